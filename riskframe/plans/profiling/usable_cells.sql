-- The cells of the usable applications.
SELECT *, x IS NULL AND word IS NULL AS missing FROM {{application_cells}} WHERE usable
