SELECT column_name, row_number() OVER (ORDER BY abs(correlation) DESC, column_name)::INT AS rank_no,
       correlation, n_rows
FROM {{target_correlations}}
WHERE correlation IS NOT NULL
QUALIFY rank_no <= 20
