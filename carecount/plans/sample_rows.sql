-- Seeded sample; below a million training rows it keeps every row.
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
SELECT * FROM training
