-- One row per application and column, with the value as text and, if finite, as a number.
SELECT id, label, column_name, column_no, value_kind, input_group, informative_missing,
       coalesce(label IN (0, 1), false) AND gender IS DISTINCT FROM 'XNA' AS usable,
       CASE WHEN value_kind <> 'text' AND isfinite(try_cast(cell AS DOUBLE))
            THEN try_cast(cell AS DOUBLE) END AS x,
       CASE WHEN value_kind = 'text' THEN cell END AS word
FROM (SELECT sk_id_curr AS id, target AS label, code_gender AS gender, COLUMNS(*)::VARCHAR
      FROM applications)
     UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id, label, gender))))
JOIN column_specs USING (column_name)
