WITH points AS (
    SELECT DISTINCT cell_no, probability AS threshold,
           sum(target) OVER down::BIGINT AS tp, sum(1 - target) OVER down::BIGINT AS fp,
           sum(target) OVER cell::BIGINT - tp AS fn, sum(1 - target) OVER cell::BIGINT - fp AS tn
    FROM {{scored_predictions}} WHERE stage = 'oof'
    WINDOW cell AS (PARTITION BY cell_no), down AS (PARTITION BY cell_no ORDER BY probability DESC)
)
SELECT *, (10 * fn + fp)::DOUBLE AS expected_cost, tp / (tp + fp) AS precision_score,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score
FROM points
