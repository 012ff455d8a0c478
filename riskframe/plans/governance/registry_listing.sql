SELECT model_version, run_id, model, imbalance, training_runs.pr_auc,
       coalesce(string_agg(alias_name, ',' ORDER BY alias_name), '') AS aliases
FROM model_bundles
LEFT JOIN training_runs USING (run_id)
LEFT JOIN {{current_aliases}} USING (model_version)
GROUP BY ALL
