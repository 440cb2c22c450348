-- Per period: rows, visits, and the rows and visits loaded two or more months late.
WITH lagged AS (
  SELECT year, month, visit_count,
         (year(created_at) * 12 + month(created_at)) - (year * 12 + month) AS lag
  FROM visits)
SELECT year, month,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COALESCE(SUM(visit_count), 0) AS BIGINT) AS total_visits,
       CAST(COUNT(*) FILTER (WHERE lag >= 2) AS BIGINT) AS late_rows,
       CAST(COALESCE(SUM(visit_count) FILTER (WHERE lag >= 2), 0) AS BIGINT) AS late_visits,
       CAST(MAX(lag) AS INTEGER) AS max_lag_months
FROM lagged GROUP BY year, month
