-- Facilities upserted from the extract; existing rows win.
WITH first_lines AS (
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
  SELECT *, TRUE AS inserted FROM new_facilities)
SELECT * FROM merged_facilities
