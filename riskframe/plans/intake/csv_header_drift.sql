WITH headers AS (
    SELECT file_name,
           coalesce(string_split(max(line_text) FILTER (line_no = 1 AND line_text <> ''), ','), []) AS found
    FROM application_lines GROUP BY file_name
), names AS (
    SELECT file_name, found, unnest(found) AS header_name FROM headers
    UNION
    SELECT file_name, found, upper(column_name) FROM headers, column_specs
)
SELECT file_name, header_name,
       CASE WHEN column_no IS NULL THEN 'unexpected'
            WHEN NOT list_contains(found, header_name) THEN 'missing'
            WHEN len([name FOR name IN found IF name = header_name]) > 1 THEN 'repeated'
            WHEN list_position(found, header_name) <> column_no THEN 'moved' END AS problem,
       column_no AS expected_no, list_position(found, header_name) AS found_no
FROM names LEFT JOIN column_specs ON header_name = upper(column_name)
WHERE problem IS NOT NULL
