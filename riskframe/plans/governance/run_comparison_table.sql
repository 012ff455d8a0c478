SELECT run_id, sweep_id,
       row_number() OVER (PARTITION BY sweep_id
                          ORDER BY pr_auc DESC NULLS LAST, started_at, run_id)::INT AS rank_no,
       rank_no = 1 AND pr_auc IS NOT NULL AS is_champion,
       model, imbalance, roc_auc, pr_auc, precision_score, recall_score, f1_score, threshold, expected_cost
FROM {{finite_runs}} WHERE run_kind IN ('grid', 'trial')
