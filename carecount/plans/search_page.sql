-- Third page of 100 of the search, with paging metadata.
WITH found AS (
  SELECT v.visit_id, v.year, v.month, v.region, v.sex, v.age_group, v.visit_count,
         p.plan_name, f.facility_name, s.service_name, s.service_category, f.facility_province, f.facility_district
  FROM visits v
  JOIN plans p ON v.plan_id = p.plan_id
  JOIN facilities f ON v.facility_id = f.facility_id
  JOIN services s ON v.service_id = s.service_id
  WHERE v.region ILIKE '%cap%' AND CASE WHEN upper(regexp_replace(v.sex, '^\s+|\s+$', '', 'g')) = 'M' THEN 'MASCULINO' WHEN upper(regexp_replace(v.sex, '^\s+|\s+$', '', 'g')) = 'F' THEN 'FEMENINO' ELSE upper(regexp_replace(v.sex, '^\s+|\s+$', '', 'g')) END = 'FEMENINO'
), total AS (SELECT COUNT(*) AS n FROM found)
SELECT found.*, CAST(total.n AS BIGINT) AS total, 3 AS page, CAST(ceil(total.n / 100.0) AS INTEGER) AS pages,
       300 < total.n AS has_next, TRUE AS has_previous
FROM found, total
ORDER BY visit_id LIMIT 100 OFFSET 200
