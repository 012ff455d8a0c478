WITH best AS (
    SELECT DISTINCT ON (cell_no) cell_no, threshold, expected_cost AS oof_cost
    FROM {{cost_curve}} ORDER BY cell_no, expected_cost, threshold DESC
), test AS (SELECT * FROM {{scored_predictions}} WHERE stage = 'test')
SELECT cell_no, threshold, oof_cost,
       coalesce(sum(if(probability >= threshold, 1 - target, 10 * target)), 0)::DOUBLE AS test_cost,
       coalesce(sum(if(probability >= 0.5, 1 - target, 10 * target)), 0)::DOUBLE AS test_cost_at_half,
       coalesce(sum(if(probability >= 1 / 11, 1 - target, 10 * target)), 0)::DOUBLE AS test_cost_analytic
FROM best LEFT JOIN test USING (cell_no)
GROUP BY ALL
