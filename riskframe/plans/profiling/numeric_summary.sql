SELECT column_name, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.99) AS p99,
       quantile_cont(x, 0.999) AS p999, max(x) AS max_value
FROM {{usable_cells}}
WHERE column_name IN ('amt_income_total', 'amt_credit', 'amt_annuity', 'cnt_children', 'days_employed')
GROUP BY column_name
