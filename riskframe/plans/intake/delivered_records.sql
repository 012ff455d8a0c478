-- One row per record with its status, a few typed values, and tallies over all of its fields.
WITH records AS (
    SELECT line_id, file_name, line_no,
           regexp_extract_all(',' || line_text, ',((?:"[^"]*"|[^,"])*)', 1) AS fields,
           CASE WHEN file_name NOT IN {{sound_headers}} THEN 'bad_header'
                WHEN len(string_split(line_text, '"')) % 2 = 0
                     OR len(fields) > (SELECT count(*) FROM column_specs) THEN 'malformed' END AS fault
    FROM application_lines WHERE line_no <> 1 AND line_text <> ''
), cells AS (
    SELECT line_id, column_name, value_kind,
           nullif(if(fields[column_no] LIKE '"%"', replace(fields[column_no][2:-2], '""', '"'),
                     fields[column_no]), '') AS word,
           CASE WHEN regexp_full_match(word, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND isfinite(try_cast(word AS DOUBLE)) THEN try_cast(word AS DOUBLE) END AS x
    FROM records, column_specs WHERE fault IS NULL
), parsed AS (
    SELECT line_id, max(x) FILTER (column_name = 'sk_id_curr') AS sk_id_curr,
           max(x) FILTER (column_name = 'target') AS target,
           max(word) FILTER (column_name = 'code_gender') AS code_gender,
           max(word) FILTER (column_name = 'name_type_suite') AS name_type_suite,
           max(x) FILTER (column_name = 'amt_credit') AS amt_credit,
           count(*) FILTER (if(value_kind = 'text', word IS NULL, x IS NULL))::INT AS n_null,
           bool_or(column_name IN ('days_birth', 'cnt_children') AND (x = floor(x)) IS NOT TRUE) AS not_whole,
           bool_or(column_name IN ('amt_income_total', 'amt_credit')
                   AND word IS NOT NULL AND x IS NULL) AS unreadable
    FROM cells GROUP BY ALL
)
SELECT file_name, line_no,
       coalesce(fault, CASE WHEN target IS NULL THEN 'no_target'
                            WHEN code_gender = 'XNA' THEN 'xna_gender' ELSE 'kept' END) AS status,
       parsed.* EXCLUDE (line_id)
FROM records LEFT JOIN parsed USING (line_id)
