-- The accepted items of servable versions with their scores.
WITH wanted AS MATERIALIZED (SELECT capture_id || '/' || item_no AS id, * FROM {{accepted_items}}),
cells AS (
    SELECT id, unnest(payload, recursive := true) FROM wanted
    UNION ALL
    SELECT id, '', NULL, NULL FROM wanted
)
SELECT * EXCLUDE id FROM wanted JOIN {{linear_scores}} USING (id, model_version)
