WITH numbers AS (
    SELECT *, median(x) OVER (PARTITION BY feature) AS middle
    FROM {{training_features}} WHERE treatment = 'numeric'
    QUALIFY middle IS NOT NULL
)
SELECT feature, count(*) - count(x) AS n_missing, min(middle) AS fill,
       avg(coalesce(x, middle)) AS center,
       CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(coalesce(x, middle)) END AS spread
FROM numbers GROUP BY feature
UNION ALL
SELECT 'missing_' || feature, 0, NULL, avg((x IS NULL)::INT), stddev_pop((x IS NULL)::INT)
FROM numbers WHERE informative GROUP BY feature HAVING count(x) < count(*)
