WITH cells AS {{application_cells}}
SELECT id AS sk_id_curr, * EXCLUDE id FROM {{derived_features}}
