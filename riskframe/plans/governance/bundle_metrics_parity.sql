WITH pairs AS (
    SELECT model_version,
           unnest(['roc_auc', 'pr_auc', 'precision_score', 'recall_score', 'threshold']) AS metric,
           unnest([b.roc_auc, b.pr_auc, b.precision_score, b.recall_score, b.threshold]) AS ours,
           unnest([r.roc_auc, r.pr_auc, r.precision_score, r.recall_score, r.threshold]) AS theirs
    FROM model_bundles b LEFT JOIN training_runs r USING (run_id)
)
SELECT model_version, metric, nullif(ours, 'nan') AS recorded, nullif(theirs, 'nan') AS logged,
       recorded IS DISTINCT FROM logged AS drifted
FROM pairs
