WITH ranked AS (
    SELECT *, probability >= 0.5 AS flagged,
           avg(target) OVER (PARTITION BY cell_no, stage ORDER BY probability DESC) AS purity,
           (rank() OVER up + count(*) OVER up) / 2 AS mid_rank
    FROM {{scored_predictions}}
    WINDOW up AS (PARTITION BY cell_no, stage ORDER BY probability)
), counted AS (
    SELECT cell_no, stage, sum(mid_rank * target) AS rank_sum, avg(purity) FILTER (target = 1) AS pr_auc,
           count(*) FILTER (target = 0 AND NOT flagged) AS tn, count(*) FILTER (target = 0 AND flagged) AS fp,
           count(*) FILTER (target = 1 AND NOT flagged) AS fn, count(*) FILTER (target = 1 AND flagged) AS tp
    FROM ranked GROUP BY ALL
)
SELECT cell_no, stage,
       (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS roc_auc, pr_auc,
       (tp + tn) / (tn + fp + fn + tp) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
       tn, fp, fn, tp, (10 * fn + fp)::DOUBLE AS expected_cost, 0.5::DOUBLE AS threshold
FROM counted
