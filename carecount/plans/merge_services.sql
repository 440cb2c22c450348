-- Services seeded and upserted from the extract.
WITH seed(service_id, service_name, service_category) AS (VALUES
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
  FROM new_names)
SELECT * FROM merged_services
