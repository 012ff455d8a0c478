-- The files whose first line is the committed header.
SELECT file_name FROM application_lines
WHERE line_no = 1
  AND line_text = (SELECT string_agg(upper(column_name), ',' ORDER BY column_no) FROM column_specs)
