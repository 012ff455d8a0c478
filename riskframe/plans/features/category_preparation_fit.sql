SELECT feature, coalesce(word, x::BIGINT::VARCHAR) AS category, count(*) AS n,
       row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, x, word) = 1 AS is_fill,
       CASE WHEN word IS NOT NULL
            THEN row_number() OVER (PARTITION BY feature ORDER BY word) - 1 END::INT AS slot_no
FROM {{training_features}}
WHERE treatment IN ('categorical', 'binary') AND (x IS NOT NULL OR word IS NOT NULL)
GROUP BY feature, x, word
