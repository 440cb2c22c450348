-- The whole cleaning sequence, in order.
WITH deduped AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY year, month, region, province, district, sex, age_group, visit_count, plan_id, facility_id, service_id
      ORDER BY visit_id) AS _rn
    FROM visits) WHERE _rn = 1
),
periods AS (SELECT * FROM deduped WHERE year BETWEEN 2020 AND 2025 AND month BETWEEN 1 AND 12),
sexed AS (SELECT * FROM (SELECT * REPLACE (CASE WHEN upper(regexp_replace(sex, '^\s+|\s+$', '', 'g')) = 'M' THEN 'MASCULINO' WHEN upper(regexp_replace(sex, '^\s+|\s+$', '', 'g')) = 'F' THEN 'FEMENINO' ELSE upper(regexp_replace(sex, '^\s+|\s+$', '', 'g')) END AS sex) FROM periods) WHERE sex IN ('MASCULINO', 'FEMENINO')),
geo AS (SELECT * REPLACE (upper(regexp_replace(region, '^\s+|\s+$', '', 'g')) AS region, upper(regexp_replace(province, '^\s+|\s+$', '', 'g')) AS province, upper(regexp_replace(district, '^\s+|\s+$', '', 'g')) AS district) FROM sexed),
filled AS (SELECT * REPLACE (COALESCE(age_group, COALESCE((SELECT age_group FROM geo WHERE age_group IS NOT NULL GROUP BY age_group ORDER BY COUNT(*) DESC, age_group ASC LIMIT 1), 'DESCONOCIDO')) AS age_group, COALESCE(region, COALESCE((SELECT region FROM geo WHERE region IS NOT NULL GROUP BY region ORDER BY COUNT(*) DESC, region ASC LIMIT 1), 'DESCONOCIDO')) AS region, COALESCE(province, COALESCE((SELECT province FROM geo WHERE province IS NOT NULL GROUP BY province ORDER BY COUNT(*) DESC, province ASC LIMIT 1), 'DESCONOCIDO')) AS province, COALESCE(district, COALESCE((SELECT district FROM geo WHERE district IS NOT NULL GROUP BY district ORDER BY COUNT(*) DESC, district ASC LIMIT 1), 'DESCONOCIDO')) AS district) FROM geo),
counted AS (SELECT * REPLACE (COALESCE(CAST(visit_count AS DOUBLE), (SELECT median(visit_count) FROM filled)) AS visit_count) FROM filled)
SELECT visit_id, year, month, region, province, district, sex, age_group, visit_count, plan_id, facility_id, service_id, created_at FROM counted WHERE visit_count > 0
