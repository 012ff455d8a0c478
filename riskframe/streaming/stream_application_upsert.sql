SELECT sk_id_curr::BIGINT AS sk_id_curr, file_name, line_no, target::BIGINT AS target, amt_credit,
       count(*) OVER (PARTITION BY records.sk_id_curr) AS n_records
FROM {{delivered_records}} records
WHERE status = 'kept' AND sk_id_curr = floor(sk_id_curr) AND abs(sk_id_curr) < 2 ** 53 AND target IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY records.sk_id_curr ORDER BY file_name DESC, line_no DESC) = 1
