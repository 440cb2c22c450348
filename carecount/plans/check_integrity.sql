-- Violations of each integrity rule of the star.
SELECT 'visits_id' AS rule, CAST((SELECT COALESCE(SUM(n) FILTER (WHERE n > 1 OR visit_id IS NULL), 0) FROM (SELECT visit_id, COUNT(*) AS n FROM visits GROUP BY visit_id)) AS BIGINT) AS violations
UNION ALL
SELECT 'visits_required' AS rule, CAST((SELECT COUNT(*) FROM visits WHERE year IS NULL OR month IS NULL OR region IS NULL OR sex IS NULL OR age_group IS NULL OR visit_count IS NULL OR plan_id IS NULL OR facility_id IS NULL OR service_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'visits_width' AS rule, CAST((SELECT COUNT(*) FROM visits WHERE COALESCE(length(region) > 100, FALSE) OR COALESCE(length(province) > 100, FALSE) OR COALESCE(length(district) > 100, FALSE) OR COALESCE(length(sex) > 20, FALSE) OR COALESCE(length(age_group) > 20, FALSE)) AS BIGINT) AS violations
UNION ALL
SELECT 'visits_plan_fk' AS rule, CAST((SELECT COUNT(*) FROM visits WHERE plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM plans WHERE plan_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'visits_facility_fk' AS rule, CAST((SELECT COUNT(*) FROM visits WHERE facility_id IS NOT NULL AND facility_id NOT IN (SELECT facility_id FROM facilities WHERE facility_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'visits_service_fk' AS rule, CAST((SELECT COUNT(*) FROM visits WHERE service_id IS NOT NULL AND service_id NOT IN (SELECT service_id FROM services WHERE service_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'facilities_id' AS rule, CAST((SELECT COALESCE(SUM(n) FILTER (WHERE n > 1 OR facility_id IS NULL), 0) FROM (SELECT facility_id, COUNT(*) AS n FROM facilities GROUP BY facility_id)) AS BIGINT) AS violations
UNION ALL
SELECT 'facilities_code_unique' AS rule, CAST((SELECT COALESCE(SUM(n) FILTER (WHERE n > 1 AND facility_code IS NOT NULL), 0) FROM (SELECT facility_code, COUNT(*) AS n FROM facilities GROUP BY facility_code)) AS BIGINT) AS violations
UNION ALL
SELECT 'facilities_required' AS rule, CAST((SELECT COUNT(*) FROM facilities WHERE facility_code IS NULL OR facility_name IS NULL OR facility_level IS NULL OR facility_region IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'facilities_width' AS rule, CAST((SELECT COUNT(*) FROM facilities WHERE COALESCE(length(facility_code) > 50, FALSE) OR COALESCE(length(facility_name) > 200, FALSE) OR COALESCE(length(facility_level) > 10, FALSE) OR COALESCE(length(facility_region) > 100, FALSE) OR COALESCE(length(facility_province) > 100, FALSE) OR COALESCE(length(facility_district) > 100, FALSE)) AS BIGINT) AS violations
UNION ALL
SELECT 'services_id' AS rule, CAST((SELECT COALESCE(SUM(n) FILTER (WHERE n > 1 OR service_id IS NULL), 0) FROM (SELECT service_id, COUNT(*) AS n FROM services GROUP BY service_id)) AS BIGINT) AS violations
UNION ALL
SELECT 'services_name_unique' AS rule, CAST((SELECT COALESCE(SUM(n) FILTER (WHERE n > 1 AND service_name IS NOT NULL), 0) FROM (SELECT service_name, COUNT(*) AS n FROM services GROUP BY service_name)) AS BIGINT) AS violations
UNION ALL
SELECT 'services_required' AS rule, CAST((SELECT COUNT(*) FROM services WHERE service_name IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'services_width' AS rule, CAST((SELECT COUNT(*) FROM services WHERE COALESCE(length(service_name) > 200, FALSE) OR COALESCE(length(service_category) > 100, FALSE)) AS BIGINT) AS violations
UNION ALL
SELECT 'plans_id' AS rule, CAST((SELECT COALESCE(SUM(n) FILTER (WHERE n > 1 OR plan_id IS NULL), 0) FROM (SELECT plan_id, COUNT(*) AS n FROM plans GROUP BY plan_id)) AS BIGINT) AS violations
UNION ALL
SELECT 'plans_name_unique' AS rule, CAST((SELECT COALESCE(SUM(n) FILTER (WHERE n > 1 AND plan_name IS NOT NULL), 0) FROM (SELECT plan_name, COUNT(*) AS n FROM plans GROUP BY plan_name)) AS BIGINT) AS violations
UNION ALL
SELECT 'plans_required' AS rule, CAST((SELECT COUNT(*) FROM plans WHERE plan_name IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'plans_width' AS rule, CAST((SELECT COUNT(*) FROM plans WHERE COALESCE(length(plan_name) > 100, FALSE)) AS BIGINT) AS violations
