-- Previous-row count within each demand series.
WITH training AS (
  SELECT v.visit_id, v.year, v.month, v.region, v.province, v.district, v.sex, v.age_group,
         f.facility_level,
         CASE WHEN s.service_category IS NULL OR s.service_category = '' THEN 'GENERAL' ELSE s.service_category END AS service_category,
         p.plan_name, v.visit_count
  FROM visits v
  JOIN plans p ON v.plan_id = p.plan_id
  JOIN facilities f ON v.facility_id = f.facility_id
  JOIN services s ON v.service_id = s.service_id
)
SELECT visit_id,
       CASE WHEN region IS NOT NULL AND sex IS NOT NULL AND age_group IS NOT NULL AND service_category IS NOT NULL AND plan_name IS NOT NULL THEN COALESCE(CAST(lag(visit_count) OVER (PARTITION BY region, sex, age_group, service_category, plan_name ORDER BY year, month, visit_id) AS DOUBLE), 0.0) ELSE 0.0 END AS lag_1
FROM training
