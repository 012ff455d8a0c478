-- The table "cells" with days_employed decoded and the derived features added.
SELECT id, column_name AS feature, x, word FROM cells WHERE column_name <> 'days_employed'
UNION ALL
SELECT id, feature, x, NULL
FROM {{derived_features}} UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE id)))
