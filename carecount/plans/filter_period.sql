-- Visits whose month overlaps 2023-03-15 .. 2024-02-10.
SELECT visit_id, year, month, region, province, district, sex, age_group, visit_count, plan_id, facility_id, service_id, created_at FROM visits
WHERE month BETWEEN 1 AND 12 AND year * 100 + month BETWEEN 202303 AND 202402
