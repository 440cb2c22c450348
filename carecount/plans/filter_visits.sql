-- Visits of 2024 in region CAPITAL with sex FEMENINO.
SELECT visit_id, year, month, region, province, district, sex, age_group, visit_count, plan_id, facility_id, service_id, created_at FROM visits WHERE year = 2024 AND region = 'CAPITAL' AND sex = 'FEMENINO'
