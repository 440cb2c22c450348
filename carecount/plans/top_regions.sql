-- The five regions with the most visits, ranked.
WITH per_region AS (SELECT region, CAST(COALESCE(SUM(visit_count), 0) AS BIGINT) AS total_visits FROM visits WHERE region IS NOT NULL GROUP BY region),
ranked AS (SELECT region, total_visits, CAST(row_number() OVER (ORDER BY total_visits DESC, region ASC) AS INTEGER) AS rank FROM per_region)
SELECT region, total_visits, rank FROM ranked WHERE rank <= 5
