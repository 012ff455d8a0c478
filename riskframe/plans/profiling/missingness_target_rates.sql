SELECT column_name, count(*) FILTER (gone) AS n_missing, count(*) FILTER (NOT gone) AS n_present,
       avg(label) FILTER (gone) AS rate_missing, avg(label) FILTER (NOT gone) AS rate_present
FROM (SELECT *, missing OR (column_name = 'days_employed' AND x = 365243) AS gone
      FROM {{usable_cells}})
GROUP BY column_name
HAVING bool_or(gone)
