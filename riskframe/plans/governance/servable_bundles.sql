-- The bundles whose input fields are, as a set, the committed ones.
SELECT model_version, intercept, terms, coalesce(threshold, 0.5) AS threshold
FROM model_bundles
WHERE list_sort(list_distinct(input_fields)) = (
    SELECT list_sort(list({'column_name': column_name, 'input_group': input_group}))
    FROM column_specs WHERE input_group IS NOT NULL)
