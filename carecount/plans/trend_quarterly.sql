-- Quarterly totals, quarter = ceil(month / 3), in period order.
SELECT printf('%d-Q%d', year, CAST(ceil(month / 3.0) AS INTEGER)) AS period, 'trimestre' AS period_type, CAST(COALESCE(SUM(visit_count), 0) AS BIGINT) AS total_visits
FROM visits GROUP BY year, CAST(ceil(month / 3.0) AS INTEGER) ORDER BY year, CAST(ceil(month / 3.0) AS INTEGER)
