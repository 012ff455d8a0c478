WITH points AS (
    SELECT column_name, x, label FROM {{usable_cells}}
    WHERE x IS NOT NULL AND column_name IN ('ext_source_2', 'days_birth', 'amt_credit', 'cnt_children')
), sorted AS (
    SELECT column_name, list(x ORDER BY x) AS xs, count(*) - 1 AS top FROM points GROUP BY column_name
), edges AS (
    SELECT DISTINCT column_name, xs[i] + (coalesce(xs[i + 1], xs[i]) - xs[i]) * rest AS edge
    FROM (SELECT *, k * top // 10 + 1 AS i, k * top % 10 / 10 AS rest FROM sorted, range(11) t(k))
), bins AS (
    SELECT column_name, row_number() OVER w AS bin_no, edge AS low_edge, lead(edge) OVER w AS high_edge
    FROM edges WINDOW w AS (PARTITION BY column_name ORDER BY edge)
)
SELECT column_name, bin_no::INT AS bin_no, low_edge, high_edge, count(*) AS n, avg(label) AS target_rate
FROM bins JOIN points USING (column_name)
WHERE x <= high_edge AND (x > low_edge OR bin_no = 1)
GROUP BY ALL
