-- Mean count of each row's region, service category and plan.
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
SELECT visit_id, COALESCE(CASE WHEN t.region IS NULL THEN NULL ELSE avg(visit_count) OVER (PARTITION BY t.region) END, (SELECT avg(visit_count) FROM training)) AS region_encoded, COALESCE(CASE WHEN t.service_category IS NULL THEN NULL ELSE avg(visit_count) OVER (PARTITION BY t.service_category) END, (SELECT avg(visit_count) FROM training)) AS service_category_encoded,
       COALESCE(CASE WHEN t.plan_name IS NULL THEN NULL ELSE avg(visit_count) OVER (PARTITION BY t.plan_name) END, (SELECT avg(visit_count) FROM training)) AS plan_name_encoded
FROM training t
