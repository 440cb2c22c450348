-- Top ten services by total visits, with name and category.
WITH per_service AS (SELECT service_id, CAST(COALESCE(SUM(visit_count), 0) AS BIGINT) AS total_visits FROM visits GROUP BY service_id)
SELECT s.service_id, s.service_name,
       CASE WHEN s.service_category IS NULL OR s.service_category = '' THEN 'Sin categoría' ELSE s.service_category END AS service_category,
       p.total_visits
FROM per_service p JOIN services s ON p.service_id = s.service_id
ORDER BY p.total_visits DESC, s.service_id ASC
LIMIT 10
