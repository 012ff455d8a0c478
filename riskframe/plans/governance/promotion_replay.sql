WITH candidates AS (
    SELECT run_id, started_at,
           CASE WHEN roc_auc >= 0.75 AND recall_score >= 0.5 AND precision_score >= 0.12
                THEN coalesce(pr_auc, '-inf') END AS score
    FROM {{finite_runs}} WHERE run_kind = 'candidate'
), judged AS (
    SELECT *, CASE WHEN score IS NULL THEN 'failed_gate'
                   WHEN score <= max(score) OVER (ORDER BY started_at, run_id
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   THEN 'not_better' ELSE 'promoted' END AS outcome
    FROM candidates
)
SELECT run_id, outcome,
       last_value(if(outcome = 'promoted', run_id, NULL) IGNORE NULLS) OVER earlier AS incumbent_run_id,
       if(outcome = 'promoted', 1 + count(*) FILTER (outcome = 'promoted') OVER earlier, NULL) AS version_no
FROM judged
WINDOW earlier AS (ORDER BY started_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
