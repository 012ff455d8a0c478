WITH numbers AS MATERIALIZED (
    SELECT id, column_name, column_no, x FROM {{usable_cells}}
    WHERE x IS NOT NULL AND column_name NOT IN ('sk_id_curr', 'target')
)
SELECT a.column_name AS left_column, b.column_name AS right_column,
       abs(corr(a.x, b.x)) AS correlation, count(*) AS n_rows
FROM numbers a JOIN numbers b ON a.id = b.id AND a.column_no < b.column_no
GROUP BY ALL
HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x) AND abs(corr(a.x, b.x)) >= 0.9
