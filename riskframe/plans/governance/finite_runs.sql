-- The tracked runs with non-finite metrics as null.
SELECT run_id, sweep_id, run_kind, started_at, model, imbalance,
       CASE WHEN isfinite(COLUMNS('_auc$|_score$|^threshold$|_cost$'))
            THEN COLUMNS('_auc$|_score$|^threshold$|_cost$') END
FROM training_runs
