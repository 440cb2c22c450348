-- One row per group of repeated rows, the smallest id.
WITH deduped AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY year, month, region, province, district, sex, age_group, visit_count, plan_id, facility_id, service_id
      ORDER BY visit_id) AS _rn
    FROM visits) WHERE _rn = 1
)
SELECT visit_id, year, month, region, province, district, sex, age_group, visit_count, plan_id, facility_id, service_id, created_at FROM deduped
