-- Lines with valid numbers projected onto the fact columns.
WITH typed AS (
  SELECT line_no, source_file, CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(year, '^\s+|\s+$', '', 'g') AS INTEGER) END AS year, CASE WHEN regexp_full_match(regexp_replace(month, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(month, '^\s+|\s+$', '', 'g') AS INTEGER) END AS month, region, province, district,
         facility_code, facility_name, facility_level, plan_name, service_name, sex, age_group,
         CASE WHEN regexp_full_match(regexp_replace(visit_count, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(visit_count, '^\s+|\s+$', '', 'g') AS INTEGER) END AS visit_count
  FROM visit_extract)
SELECT line_no, year, month,
         substring(COALESCE(region, 'NO_ESPECIFICADO'), 1, 100) AS region,
         substring(province, 1, 100) AS province, substring(district, 1, 100) AS district,
         substring(COALESCE(sex, 'NO_ESPECIFICADO'), 1, 20) AS sex,
         substring(COALESCE(age_group, 'NO_ESPECIFICADO'), 1, 20) AS age_group,
         visit_count, plan_name, facility_code, service_name
FROM typed WHERE year IS NOT NULL AND month IS NOT NULL AND visit_count IS NOT NULL
