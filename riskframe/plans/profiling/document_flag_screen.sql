WITH flags AS (
    SELECT column_name, x, count(x) OVER (PARTITION BY column_name, x) AS alike
    FROM {{usable_cells}} WHERE starts_with(column_name, 'flag_document_')
)
SELECT column_name, max(alike) / nullif(count(x), 0) AS top_share, avg(x) AS mean_value,
       min(correlation) AS corr_target, coalesce(top_share >= 0.99, false) AS to_drop
FROM flags LEFT JOIN {{target_correlations}} USING (column_name)
GROUP BY column_name
