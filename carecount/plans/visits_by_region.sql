-- Top ten regions by total visits, with distinct facilities.
SELECT region, CAST(COALESCE(SUM(visit_count), 0) AS BIGINT) AS total_visits, CAST(COUNT(DISTINCT facility_id) AS BIGINT) AS facility_count
FROM visits GROUP BY region
ORDER BY total_visits DESC, region ASC NULLS LAST
LIMIT 10
