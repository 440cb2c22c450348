-- Extract lines with year, month and count parsed as integers.
WITH typed AS (
  SELECT line_no, source_file, CASE WHEN regexp_full_match(regexp_replace(year, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(year, '^\s+|\s+$', '', 'g') AS INTEGER) END AS year, CASE WHEN regexp_full_match(regexp_replace(month, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(month, '^\s+|\s+$', '', 'g') AS INTEGER) END AS month, region, province, district,
         facility_code, facility_name, facility_level, plan_name, service_name, sex, age_group,
         CASE WHEN regexp_full_match(regexp_replace(visit_count, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(visit_count, '^\s+|\s+$', '', 'g') AS INTEGER) END AS visit_count
  FROM visit_extract)
SELECT * FROM typed
