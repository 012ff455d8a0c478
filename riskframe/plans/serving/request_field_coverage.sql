WITH items AS MATERIALIZED {{accepted_items}},
sent AS (SELECT unnest(payload, recursive := true) FROM items),
known AS (
    SELECT column_name, min(x) AS low, max(x) AS high, list(DISTINCT word) AS words,
           avg(missing::INT) AS training_missing_share
    FROM {{usable_cells}} WHERE input_group IS NOT NULL GROUP BY column_name
)
SELECT known.column_name, count(sent.column_name) AS n_given,
       1 - count(sent.column_name) / (SELECT nullif(count(*), 0) FROM items) AS request_missing_share,
       training_missing_share,
       n_given - count(*) FILTER (x BETWEEN low AND high OR list_contains(words, word)) AS n_novel
FROM known LEFT JOIN sent ON sent.column_name = known.column_name
GROUP BY known.column_name, training_missing_share
