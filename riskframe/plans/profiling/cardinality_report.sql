SELECT column_name, count(category) AS n_unique,
       first(category ORDER BY n DESC, category) AS top_value, max(share) AS top_share
FROM column_specs LEFT JOIN {{category_target_rates}} USING (column_name)
WHERE value_kind = 'text'
GROUP BY column_name
