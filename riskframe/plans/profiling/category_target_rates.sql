SELECT column_name, word AS category, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share, avg(label) AS target_rate
FROM {{usable_cells}}
WHERE word IS NOT NULL
GROUP BY column_name, word
