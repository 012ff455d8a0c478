WITH ids AS (
    SELECT cell_no, sk_id_curr, count(*) AS copies, count(DISTINCT grid_predictions) AS forms,
           count(DISTINCT fold) FILTER (stage = 'oof') AS folds,
           count(DISTINCT stage) FILTER (stage IN ('oof', 'test')) AS stages,
           count(*) FILTER (probability BETWEEN 0 AND 1) AS scores
    FROM grid_predictions GROUP BY ALL
)
SELECT cell_no, sum(copies)::BIGINT AS n_rows, count(*) AS n_ids, sum(copies - forms)::BIGINT AS n_repeated,
       count(*) FILTER (folds > 1) AS n_multi_fold, count(*) FILTER (stages = 2) AS n_leaked,
       min(everyone) - count(*) FILTER (scores > 0) AS n_unscored,
       n_repeated + n_multi_fold + n_leaked + n_unscored = 0 AS passed
FROM ids, (SELECT count(DISTINCT sk_id_curr) AS everyone FROM ids)
GROUP BY cell_no
