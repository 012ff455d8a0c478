SELECT DISTINCT ON (cell_no, cost_fn) cell_no, cost_fn, threshold, fn, fp,
       (cost_fn * fn + fp)::DOUBLE AS expected_cost, 1 / (1 + cost_fn) AS analytic_threshold
FROM {{cost_curve}}, unnest([1, 2, 5, 10, 20, 50]) costs(cost_fn)
ORDER BY cell_no, cost_fn, cost_fn * fn + fp, threshold DESC
