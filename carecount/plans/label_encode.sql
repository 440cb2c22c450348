-- Zero-based rank of sex, facility level and age category among sorted values.
WITH training AS (
  SELECT v.visit_id, v.year, v.month, v.region, v.province, v.district, v.sex, v.age_group,
         f.facility_level,
         CASE WHEN s.service_category IS NULL OR s.service_category = '' THEN 'GENERAL' ELSE s.service_category END AS service_category,
         p.plan_name, v.visit_count
  FROM visits v
  JOIN plans p ON v.plan_id = p.plan_id
  JOIN facilities f ON v.facility_id = f.facility_id
  JOIN services s ON v.service_id = s.service_id
), categorised AS (SELECT *, CASE WHEN age_group IN ('00-04', '05-11') THEN 'INFANCIA'
            WHEN age_group = '12-17' THEN 'ADOLESCENCIA'
            WHEN age_group IN ('18-29', '30-59') THEN 'ADULTOS'
            WHEN age_group IN ('60+', '60-69', '70+') THEN 'ADULTOS_MAYORES'
            ELSE 'ADULTOS' END AS age_category FROM training)
SELECT visit_id, CAST(dense_rank() OVER (ORDER BY COALESCE(CAST(sex AS VARCHAR), 'None')) - 1 AS INTEGER) AS sex_encoded, CAST(dense_rank() OVER (ORDER BY COALESCE(CAST(facility_level AS VARCHAR), 'None')) - 1 AS INTEGER) AS facility_level_encoded,
       CAST(dense_rank() OVER (ORDER BY COALESCE(CAST(age_category AS VARCHAR), 'None')) - 1 AS INTEGER) AS age_category_encoded
FROM categorised
