WITH runs AS {{finite_runs}}, candidates AS (
    SELECT run_id, pr_auc,
           (SELECT model_version FROM alias_moves
            WHERE alias_name = 'production' AND moved_at <= started_at
            ORDER BY moved_at DESC, move_id DESC LIMIT 1) AS incumbent_version
    FROM runs WHERE run_kind = 'candidate'
)
SELECT candidates.*, runs.pr_auc AS incumbent_pr_auc,
       incumbent_version IS NULL
           OR coalesce(candidates.pr_auc > coalesce(runs.pr_auc, '-inf'), false) AS beats_incumbent
FROM candidates
LEFT JOIN model_bundles ON model_version = incumbent_version
LEFT JOIN runs ON runs.run_id = model_bundles.run_id
