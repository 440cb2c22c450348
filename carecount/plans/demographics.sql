-- Age-group totals and sex totals in one result.
SELECT 'age_group' AS dimension, age_group AS value, CAST(COALESCE(SUM(visit_count), 0) AS BIGINT) AS total_visits FROM visits GROUP BY age_group
UNION ALL
SELECT 'sex' AS dimension, sex AS value, CAST(COALESCE(SUM(visit_count), 0) AS BIGINT) AS total_visits FROM visits GROUP BY sex
