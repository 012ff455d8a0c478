-- Every application's score under every servable bundle.
WITH cells AS MATERIALIZED {{application_cells}},
wanted AS (SELECT sk_id_curr AS id, model_version FROM applications, model_bundles)
SELECT id AS sk_id_curr, * EXCLUDE id FROM {{linear_scores}}
