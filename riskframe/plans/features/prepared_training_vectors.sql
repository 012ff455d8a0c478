WITH given AS {{training_features}},
scales AS {{numeric_preparation_fit}},
known AS {{category_preparation_fit}},
fills AS (SELECT feature, category AS usual FROM known WHERE is_fill),
entries AS (
    SELECT id, 1 + informative::INT AS block, feature, 0 AS slot_no,
           (coalesce(x, fill) - center) / spread AS entry
    FROM given JOIN scales USING (feature)
    UNION ALL
    SELECT id, 3, given.feature, 0, ((x IS NULL)::INT - center) / spread
    FROM given JOIN scales ON scales.feature = 'missing_' || given.feature
    UNION ALL
    SELECT id, 4, feature, slot_no, (coalesce(word, usual) = category)::INT
    FROM given JOIN fills USING (feature) JOIN known USING (feature) WHERE treatment = 'categorical'
    UNION ALL
    SELECT id, 5, feature, 0, coalesce(x, try_cast(usual AS DOUBLE))
    FROM given JOIN fills USING (feature) WHERE treatment = 'binary'
)
SELECT sk_id_curr, target, list(entry ORDER BY block, feature, slot_no) AS features
FROM entries JOIN applications ON id = sk_id_curr
GROUP BY ALL
