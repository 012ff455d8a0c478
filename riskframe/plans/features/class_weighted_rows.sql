SELECT sk_id_curr, target, count(*) OVER () / (2 * count(*) OVER own) AS balanced_weight,
       CASE WHEN target = 0 THEN 1 ELSE sum(1 - target) OVER () / count(*) OVER own END AS positive_weight
FROM {{usable_applications}}
WINDOW own AS (PARTITION BY target)
