-- Rows, total visits, distinct periods and the average per period.
WITH periods AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT year, month FROM visits))
SELECT CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COALESCE(SUM(visit_count), 0) AS BIGINT) AS total_visits,
       CAST((SELECT n FROM periods) AS BIGINT) AS months,
       CASE WHEN (SELECT n FROM periods) > 0
            THEN CAST(COALESCE(SUM(visit_count), 0) AS DOUBLE) / (SELECT n FROM periods)
            ELSE 0.0 END AS monthly_average
FROM visits
