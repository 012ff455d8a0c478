-- One row per usable application and model feature, with the feature's group.
WITH cells AS {{usable_cells}}
SELECT id, feature, x, word, coalesce(informative_missing, false) AS informative,
       CASE WHEN feature = 'flag_not_employed' THEN 'binary'
            WHEN column_name IS NULL THEN 'numeric' ELSE input_group END AS treatment
FROM {{feature_cells}} LEFT JOIN column_specs ON feature = column_name
