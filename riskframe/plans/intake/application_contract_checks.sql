WITH kept AS (
    SELECT *, count(sk_id_curr) OVER (PARTITION BY file_name, sk_id_curr) AS copies
    FROM {{delivered_records}} WHERE status = 'kept'
), tallies AS (
    SELECT file_name, file_name IN {{sound_headers}} AS header, count(line_no) AS "rows",
           count(DISTINCT target) FILTER (target IN (0, 1)) AS both_classes, avg(target) AS target_rate,
           count(line_no) - count(sk_id_curr) AS id_null,
           count(DISTINCT sk_id_curr) FILTER (copies > 1) AS id_repeated,
           count(*) FILTER (target NOT IN (0, 1)) AS target_domain,
           count(*) FILTER (not_whole) AS integer_kind, count(*) FILTER (unreadable) AS float_kind
    FROM (SELECT DISTINCT file_name FROM application_lines) LEFT JOIN kept USING (file_name)
    GROUP BY file_name
), checks AS (
    SELECT *, CASE check_name WHEN 'header' THEN observed = 1 WHEN 'rows' THEN observed > 0
                  WHEN 'both_classes' THEN observed = 2
                  WHEN 'target_rate' THEN coalesce(observed > 0.05 AND observed < 0.12, false)
                  ELSE observed = 0 END AS passed
    FROM (SELECT file_name, COLUMNS(* EXCLUDE file_name)::DOUBLE FROM tallies)
         UNPIVOT INCLUDE NULLS (observed FOR check_name IN (COLUMNS(* EXCLUDE file_name)))
)
SELECT *, bool_and(passed) OVER (PARTITION BY file_name) AS file_passed FROM checks
