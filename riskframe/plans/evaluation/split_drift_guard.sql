WITH members AS (
    SELECT cell_no, stage, sk_id_curr, bool_or(target = 1)::INT AS bad FROM grid_predictions GROUP BY ALL
), cells AS (
    SELECT cell_no, count(*) FILTER (stage = 'test') AS n_test, count(*) FILTER (stage = 'oof') AS n_train,
           sha256(coalesce(string_agg(sk_id_curr::VARCHAR, ',' ORDER BY sk_id_curr)
                           FILTER (stage = 'test'), '')) AS test_checksum,
           avg(bad) FILTER (stage = 'test') AS test_rate, avg(bad) FILTER (stage = 'oof') AS train_rate
    FROM members GROUP BY cell_no
)
SELECT cell_no, n_test, n_train, test_checksum,
       test_checksum = first_value(test_checksum) OVER (ORDER BY cell_no) AS same_as_first,
       test_rate, train_rate, coalesce(abs(test_rate - train_rate) < 0.005, false) AS stratified
FROM cells
