WITH judged AS (
    SELECT run_id, criterion, observed, minimum::DOUBLE AS minimum,
           coalesce(observed >= minimum::DOUBLE, false) AS passed
    FROM {{finite_runs}}
         UNPIVOT INCLUDE NULLS (observed FOR criterion IN (roc_auc, recall_score, precision_score))
    JOIN (VALUES ('roc_auc', 0.75), ('recall_score', 0.5), ('precision_score', 0.12))
         limits(criterion, minimum) USING (criterion)
    WHERE run_kind = 'candidate'
)
SELECT *, bool_and(passed) OVER (PARTITION BY run_id) AS gate_passed FROM judged
