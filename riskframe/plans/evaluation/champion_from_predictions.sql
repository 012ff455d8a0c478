WITH champion AS (
    SELECT cell_no, chosen.threshold, roc_auc, pr_auc, test_cost
    FROM {{evaluate_predictions}} JOIN {{cost_optimal_threshold}} chosen USING (cell_no)
    WHERE stage = 'test' AND roc_auc IS NOT NULL
    ORDER BY pr_auc DESC, cell_no LIMIT 1
)
SELECT cell_no, threshold, roc_auc, pr_auc,
       coalesce(avg(target) FILTER (probability >= threshold), 0) AS precision_score,
       avg((probability >= threshold)::INT) FILTER (target = 1) AS recall_score,
       test_cost AS expected_cost,
       roc_auc >= 0.75 AND recall_score >= 0.5 AND precision_score >= 0.12 AS gate_passed
FROM champion JOIN {{scored_predictions}} USING (cell_no)
WHERE stage = 'test'
GROUP BY cell_no, threshold, roc_auc, pr_auc, test_cost
