-- Every descriptive report of 2024: totals, cost and, for regions, facilities.
WITH v AS (SELECT * FROM visits WHERE year = 2024 AND month BETWEEN 1 AND 12), r AS (
  SELECT 'region' AS report, region AS value, visit_count, facility_id FROM v
  UNION ALL SELECT 'sex', sex, visit_count, NULL FROM v
  UNION ALL SELECT 'age_group', age_group, visit_count, NULL FROM v
  UNION ALL SELECT 'service', s.service_name, visit_count, NULL FROM v JOIN services s ON v.service_id = s.service_id
  UNION ALL SELECT 'mes', '2024-' || lpad(CAST(month AS VARCHAR), 2, '0'), visit_count, NULL FROM v
  UNION ALL SELECT 'trimestre', '2024-Q' || CAST(quarter(make_date(2024, month, 1)) AS VARCHAR), visit_count, NULL FROM v
  UNION ALL SELECT 'año', '2024', visit_count, NULL FROM v
)
SELECT report, value, CAST(COALESCE(sum(visit_count), 0) AS BIGINT) AS total_visits,
       COALESCE(sum(visit_count), 0) * CAST(150.0 AS DOUBLE) AS estimated_cost,
       CASE WHEN report = 'region' THEN count(DISTINCT facility_id) END AS facility_count
FROM r GROUP BY report, value
