SELECT column_name, value_kind, count(*) FILTER (missing) AS n_missing,
       100 * avg(missing::INT) AS pct_missing,
       row_number() OVER (ORDER BY count(*) FILTER (missing) DESC, column_name)::INT AS rank_no
FROM {{usable_cells}}
GROUP BY column_name, value_kind
