WITH usable AS {{usable_applications}}, pairs AS (
    SELECT 'car_age' AS check_name, coalesce(flag_own_car, '(null)') AS flag_value,
           isfinite(own_car_age) IS NOT TRUE AS is_absent, target
    FROM usable
    UNION ALL
    SELECT 'not_employed', coalesce(flag_emp_phone::VARCHAR, '(null)'),
           days_employed IS NOT DISTINCT FROM 365243, target
    FROM usable
), counted AS (
    SELECT check_name, flag_value, is_absent, count(*) AS n, avg(target) AS target_rate
    FROM pairs GROUP BY ALL
)
SELECT *, sum(CASE WHEN concat_ws(' ', check_name, flag_value, is_absent) IN (
                  'car_age N true', 'car_age Y false', 'not_employed 0 true', 'not_employed 1 false')
              THEN 0 ELSE n END) OVER (PARTITION BY check_name)::BIGINT AS n_exceptions,
       n_exceptions = 0 AS identity_holds
FROM counted
