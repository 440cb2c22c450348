-- Rows with year 2020-2025, month 1-12 and a positive count.
SELECT visit_id, year, month, region, province, district, sex, age_group, visit_count, plan_id, facility_id, service_id, created_at FROM visits WHERE year BETWEEN 2020 AND 2025 AND month BETWEEN 1 AND 12 AND visit_count > 0
