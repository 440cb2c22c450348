-- Months without rows inside each demand series, with the months around the gap.
WITH months AS (
  SELECT DISTINCT v.region, v.sex, v.age_group,
         CASE WHEN s.service_category IS NULL OR s.service_category = '' THEN 'GENERAL' ELSE s.service_category END AS service_category,
         p.plan_name, make_date(v.year, v.month, 1) AS m
  FROM visits v
  JOIN plans p ON v.plan_id = p.plan_id
  JOIN facilities f ON v.facility_id = f.facility_id
  JOIN services s ON v.service_id = s.service_id
  WHERE v.month BETWEEN 1 AND 12 AND v.region IS NOT NULL AND v.sex IS NOT NULL AND v.age_group IS NOT NULL
), pairs AS (
  SELECT *, lead(m) OVER (PARTITION BY region, sex, age_group, service_category, plan_name ORDER BY m) AS n FROM months
), gaps AS (
  SELECT *, unnest(generate_series(m + INTERVAL 1 MONTH, n - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS g
  FROM pairs WHERE n > m + INTERVAL 1 MONTH
)
SELECT region, sex, age_group, service_category, plan_name, strftime(g, '%Y-%m') AS period,
       strftime(m, '%Y-%m') AS previous_period, strftime(n, '%Y-%m') AS next_period
FROM gaps
