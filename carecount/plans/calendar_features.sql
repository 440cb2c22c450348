-- Quarter, semester, peak season and first day of the month.
SELECT visit_id,
       CAST(floor((month - 1) / 3.0) + 1 AS INTEGER) AS quarter,
       CASE WHEN month IS NULL THEN NULL WHEN month <= 6 THEN 1 ELSE 2 END AS semester,
       CASE WHEN month IS NULL THEN NULL WHEN month IN (1, 2, 6, 7, 8, 12) THEN 1 ELSE 0 END AS peak_season,
       CASE WHEN month BETWEEN 1 AND 12 AND year IS NOT NULL THEN make_date(year, month, 1) END AS month_start
FROM visits
