WITH points AS (
    SELECT cell_no, probability AS x, target FROM {{scored_predictions}} WHERE stage = 'oof'
), sorted AS (
    SELECT cell_no, list(x ORDER BY x) AS xs, count(*) - 1 AS top FROM points GROUP BY cell_no
), edges AS (
    SELECT DISTINCT cell_no, xs[i] + (coalesce(xs[i + 1], xs[i]) - xs[i]) * rest AS edge
    FROM (SELECT *, k * top // 10 + 1 AS i, k * top % 10 / 10 AS rest FROM sorted, range(11) t(k))
), bins AS (
    SELECT cell_no, row_number() OVER w AS bin_no, edge AS low_edge, lead(edge) OVER w AS high_edge
    FROM edges WINDOW w AS (PARTITION BY cell_no ORDER BY edge)
)
SELECT cell_no, bin_no::INT AS bin_no, low_edge, high_edge, count(*) AS n,
       avg(x) AS mean_probability, avg(target) AS target_rate
FROM bins JOIN points USING (cell_no)
WHERE x <= high_edge AND (x > low_edge OR bin_no = 1)
GROUP BY ALL
