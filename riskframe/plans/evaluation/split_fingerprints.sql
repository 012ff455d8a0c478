WITH cells AS (
    SELECT cell_no, count(DISTINCT sk_id_curr) FILTER (stage = 'test') AS n_test,
           coalesce(bit_xor(DISTINCT ('0x' || left(md5(sk_id_curr::VARCHAR), 15))::BIGINT)
                    FILTER (stage = 'test'), 0) AS fingerprint
    FROM grid_predictions GROUP BY cell_no
)
SELECT *, fingerprint = first_value(fingerprint) OVER (ORDER BY cell_no) AS same_as_first FROM cells
