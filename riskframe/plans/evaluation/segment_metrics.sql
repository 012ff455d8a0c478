WITH ranked AS (
    SELECT cell_no, coalesce(organization_type, '(unknown)') AS segment, scored.target, probability,
           (rank() OVER up + count(*) OVER up) / 2 AS mid_rank
    FROM {{scored_predictions}} scored LEFT JOIN applications USING (sk_id_curr)
    WINDOW up AS (PARTITION BY cell_no, coalesce(organization_type, '(unknown)') ORDER BY probability)
)
SELECT cell_no, segment, count(*) AS n, avg(target) AS target_rate, avg(probability) AS mean_probability,
       (sum(mid_rank * target) - sum(target) * (sum(target) + 1) / 2)
           / nullif(sum(target) * sum(1 - target), 0) AS roc_auc
FROM ranked GROUP BY ALL
