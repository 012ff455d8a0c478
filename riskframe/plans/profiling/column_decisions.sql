WITH reasons AS (
    SELECT column_name, informative_missing, pct_missing, correlation,
           CASE WHEN regexp_matches(column_name, '_(avg|mode)$')
                     AND regexp_replace(column_name, '_(avg|mode)$', '_medi')
                         IN (SELECT column_name FROM column_specs) THEN 'housing_duplicate'
                WHEN to_drop THEN 'near_constant'
                WHEN column_name IN ('flag_emp_phone', 'obs_60_cnt_social_circle', 'region_rating_client')
                THEN 'near_duplicate' END AS reason
    FROM column_specs
    JOIN {{missingness_report}} USING (column_name)
    LEFT JOIN {{document_flag_screen}} USING (column_name)
    LEFT JOIN {{target_correlations}} USING (column_name)
    WHERE column_name NOT IN ('sk_id_curr', 'target')
)
SELECT column_name,
       CASE WHEN reason IS NOT NULL THEN 'drop'
            WHEN informative_missing THEN 'keep_with_indicator' ELSE 'keep' END AS decision,
       reason, pct_missing, correlation AS corr_target
FROM reasons
