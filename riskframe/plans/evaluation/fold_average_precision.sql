WITH ranked AS (
    SELECT *, avg(target) OVER (PARTITION BY cell_no, fold ORDER BY probability DESC) AS purity
    FROM {{scored_predictions}} WHERE stage = 'oof' AND fold IS NOT NULL
), folds AS (
    SELECT cell_no, fold, count(*) AS n, sum(target)::BIGINT AS n_positive,
           avg(purity) FILTER (target = 1) AS pr_auc
    FROM ranked GROUP BY ALL
)
SELECT *, avg(pr_auc) OVER (PARTITION BY cell_no) AS mean_pr_auc FROM folds
