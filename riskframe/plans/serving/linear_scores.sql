-- The score of each (id, model_version) in a table "wanted", from the features in "cells".
WITH effects AS (
    SELECT wanted.id, model_version, intercept, threshold,
           weight * (CASE WHEN x IS NULL AND word IS NULL THEN fill
                          WHEN kind = 'number' THEN x
                          WHEN kind = 'category' THEN coalesce(word = category, false)::INT
                          WHEN kind = 'missing' THEN 0 END - center) / nullif(spread, 0) AS effect
    FROM wanted
    JOIN (SELECT * EXCLUDE terms, unnest(terms, recursive := true) FROM {{servable_bundles}}) terms
         USING (model_version)
    LEFT JOIN {{feature_cells}} given ON given.id = wanted.id AND given.feature = terms.feature
)
SELECT id, model_version, 1 / (1 + exp(-intercept - coalesce(sum(effect), 0))) AS probability,
       probability >= threshold AS decision, threshold
FROM effects GROUP BY id, model_version, intercept, threshold
