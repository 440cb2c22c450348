-- Yearly totals, in year order.
SELECT CAST(year AS VARCHAR) AS period, 'año' AS period_type, CAST(COALESCE(SUM(visit_count), 0) AS BIGINT) AS total_visits
FROM visits GROUP BY year ORDER BY year
