-- The derived features of each id in a table "cells" of (id, column_name, x).
WITH wide AS (
    SELECT id,
           max(x) FILTER (column_name = 'amt_annuity') AS annuity,
           max(x) FILTER (column_name = 'amt_credit') AS credit,
           max(x) FILTER (column_name = 'amt_goods_price') AS goods,
           max(x) FILTER (column_name = 'amt_income_total') AS income,
           max(x) FILTER (column_name = 'cnt_fam_members') AS people,
           max(x) FILTER (column_name = 'days_birth') AS born,
           max(x) FILTER (column_name = 'days_employed') AS employed,
           sum(x) FILTER (starts_with(column_name, 'amt_req_credit_bureau_')) AS inquiries,
           avg(x) FILTER (starts_with(column_name, 'ext_source_')) AS score,
           count(x) FILTER (starts_with(column_name, 'ext_source_')) AS scores
    FROM cells GROUP BY id
), unguarded AS (
    SELECT id, nullif(employed, 365243) AS days_employed,
           (employed IS NOT DISTINCT FROM 365243)::DOUBLE AS flag_not_employed,
           annuity / nullif(income, 0) AS annuity_income_ratio, inquiries AS bureau_inquiry_total,
           credit / nullif(income, 0) AS credit_income_ratio, annuity / nullif(credit, 0) AS credit_term,
           nullif(employed, 365243) / nullif(born, 0) AS employed_age_ratio,
           scores::DOUBLE AS ext_source_count, score AS ext_source_mean,
           goods / nullif(credit, 0) AS goods_credit_ratio, income / nullif(people, 0) AS income_per_person
    FROM wide
)
SELECT id, CASE WHEN isfinite(COLUMNS(* EXCLUDE id)) THEN COLUMNS(* EXCLUDE id) END FROM unguarded
