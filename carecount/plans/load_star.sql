-- Counts of the whole load.
WITH typed AS (
  SELECT line_no, source_file, CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(year, '^\s+|\s+$', '', 'g') AS INTEGER) END AS year, CASE WHEN regexp_full_match(regexp_replace(month, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(month, '^\s+|\s+$', '', 'g') AS INTEGER) END AS month, region, province, district,
         facility_code, facility_name, facility_level, plan_name, service_name, sex, age_group,
         CASE WHEN regexp_full_match(regexp_replace(visit_count, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(visit_count, '^\s+|\s+$', '', 'g') AS INTEGER) END AS visit_count
  FROM visit_extract),
first_lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY facility_code ORDER BY line_no) AS _rn
    FROM visit_extract WHERE facility_code IS NOT NULL AND facility_name IS NOT NULL) WHERE _rn = 1),
new_facilities AS (
  SELECT (SELECT COALESCE(max(facility_id), 0) FROM facilities) + row_number() OVER (ORDER BY line_no) AS facility_id,
         facility_code,
         substring(facility_name, 1, 200) AS facility_name,
         substring(COALESCE(facility_level, 'NO_ESPECIFICADO'), 1, 10) AS facility_level,
         substring(COALESCE(region, 'NO_ESPECIFICADO'), 1, 100) AS facility_region,
         substring(province, 1, 100) AS facility_province,
         substring(district, 1, 100) AS facility_district
  FROM first_lines WHERE facility_code NOT IN (SELECT facility_code FROM facilities WHERE facility_code IS NOT NULL)),
merged_facilities AS (
  SELECT facility_id, facility_code, facility_name, facility_level, facility_region, facility_province, facility_district, FALSE AS inserted FROM facilities
  UNION ALL
  SELECT *, TRUE AS inserted FROM new_facilities),
seed(service_id, service_name, service_category) AS (VALUES
  (1, 'MEDICINA GENERAL', 'CONSULTA_EXTERNA'), (2, 'PEDIATRIA', 'CONSULTA_EXTERNA'), (3, 'GINECOLOGIA', 'CONSULTA_EXTERNA'),
  (4, 'OBSTETRICIA', 'CONSULTA_EXTERNA'), (5, 'EMERGENCIA', 'EMERGENCIA'), (6, 'HOSPITALIZACION', 'HOSPITALIZACION'),
  (7, 'CIRUGIA', 'CIRUGIA'), (8, 'LABORATORIO', 'APOYO_DIAGNOSTICO'), (9, 'RADIOLOGIA', 'APOYO_DIAGNOSTICO'),
  (10, 'FARMACIA', 'APOYO_CLINICO')),
seeded AS (
  SELECT service_id, service_name, service_category, FALSE AS inserted FROM services
  UNION ALL
  SELECT CAST(service_id AS BIGINT), service_name, service_category, TRUE FROM seed
  WHERE service_name NOT IN (SELECT service_name FROM services WHERE service_name IS NOT NULL)),
new_names AS (
  SELECT DISTINCT substring(service_name, 1, 200) AS service_name FROM visit_extract
  WHERE service_name IS NOT NULL
    AND substring(service_name, 1, 200) NOT IN (SELECT service_name FROM seeded WHERE service_name IS NOT NULL)),
merged_services AS (
  SELECT * FROM seeded
  UNION ALL
  SELECT (SELECT COALESCE(max(service_id), 0) FROM seeded) + row_number() OVER (ORDER BY service_name) AS service_id,
         service_name, 'OTRO' AS service_category, TRUE AS inserted
  FROM new_names),
classified AS (
  SELECT t.*, p.plan_id, f.facility_id, s.service_id,
    CASE WHEN p.plan_id IS NULL THEN 'plan_invalido'
         WHEN f.facility_id IS NULL THEN 'ipress_invalido'
         WHEN s.service_id IS NULL THEN 'servicio_invalido'
         WHEN t.year IS NULL OR t.month IS NULL OR t.visit_count IS NULL THEN 'otros_errores' END AS reason
  FROM typed t
  LEFT JOIN plans p ON t.plan_name = p.plan_name
  LEFT JOIN merged_facilities f ON t.facility_code = f.facility_code
  LEFT JOIN merged_services s ON substring(t.service_name, 1, 200) = s.service_name)
SELECT CAST(COUNT(*) AS BIGINT) AS processed,
       CAST(COUNT(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS inserted,
       CAST(COUNT(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS errors,
       CAST(COUNT(*) FILTER (WHERE reason = 'plan_invalido') AS BIGINT) AS plan_invalido,
       CAST(COUNT(*) FILTER (WHERE reason = 'ipress_invalido') AS BIGINT) AS ipress_invalido,
       CAST(COUNT(*) FILTER (WHERE reason = 'servicio_invalido') AS BIGINT) AS servicio_invalido,
       CAST(COUNT(*) FILTER (WHERE reason = 'otros_errores') AS BIGINT) AS otros_errores
FROM classified
