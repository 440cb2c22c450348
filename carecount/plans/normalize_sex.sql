-- Rows whose sex normalises to MASCULINO or FEMENINO, with that value.
WITH n AS (SELECT * REPLACE (CASE WHEN upper(regexp_replace(sex, '^\s+|\s+$', '', 'g')) = 'M' THEN 'MASCULINO' WHEN upper(regexp_replace(sex, '^\s+|\s+$', '', 'g')) = 'F' THEN 'FEMENINO' ELSE upper(regexp_replace(sex, '^\s+|\s+$', '', 'g')) END AS sex) FROM visits)
SELECT visit_id, year, month, region, province, district, sex, age_group, visit_count, plan_id, facility_id, service_id, created_at FROM n WHERE sex IN ('MASCULINO', 'FEMENINO')
