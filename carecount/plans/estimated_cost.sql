-- Total visits and flat-rate cost (150.0 per visit) per region.
SELECT region, CAST(COALESCE(SUM(visit_count), 0) AS BIGINT) AS total_visits, CAST(COALESCE(SUM(visit_count), 0) AS DOUBLE) * 150.0 AS estimated_cost
FROM visits GROUP BY region
