-- Visits whose age band overlaps ages 10 to 25.
WITH banded AS (
  SELECT *,
    CASE WHEN regexp_full_match(age_group, '[0-9]+-[0-9]+') THEN TRY_CAST(split_part(age_group, '-', 1) AS INTEGER)
         WHEN regexp_full_match(age_group, '[0-9]+\+') THEN TRY_CAST(rtrim(age_group, '+') AS INTEGER) END AS lo,
    CASE WHEN regexp_full_match(age_group, '[0-9]+-[0-9]+') THEN TRY_CAST(split_part(age_group, '-', 2) AS INTEGER)
         WHEN regexp_full_match(age_group, '[0-9]+\+') THEN 120 END AS hi
  FROM visits)
SELECT visit_id, year, month, region, province, district, sex, age_group, visit_count, plan_id, facility_id, service_id, created_at FROM banded WHERE lo <= 25 AND hi >= 10
