-- Calendar features standardised with population moments.
WITH training AS (
  SELECT v.visit_id, v.year, v.month, v.region, v.province, v.district, v.sex, v.age_group,
         f.facility_level,
         CASE WHEN s.service_category IS NULL OR s.service_category = '' THEN 'GENERAL' ELSE s.service_category END AS service_category,
         p.plan_name, v.visit_count
  FROM visits v
  JOIN plans p ON v.plan_id = p.plan_id
  JOIN facilities f ON v.facility_id = f.facility_id
  JOIN services s ON v.service_id = s.service_id
), calendar AS (SELECT visit_id, CAST(year AS DOUBLE) AS year, CAST(month AS DOUBLE) AS month,
         CAST(floor((month - 1) / 3.0) + 1 AS DOUBLE) AS quarter,
         CASE WHEN month <= 6 THEN 1.0 ELSE 2.0 END AS semester,
         CASE WHEN month IN (1, 2, 6, 7, 8, 12) THEN 1.0 ELSE 0.0 END AS peak_season FROM training)
SELECT visit_id, CASE WHEN stddev_pop(year) OVER () > 0 THEN (year - avg(year) OVER ()) / stddev_pop(year) OVER () ELSE 0.0 END AS year_z, CASE WHEN stddev_pop(month) OVER () > 0 THEN (month - avg(month) OVER ()) / stddev_pop(month) OVER () ELSE 0.0 END AS month_z, CASE WHEN stddev_pop(quarter) OVER () > 0 THEN (quarter - avg(quarter) OVER ()) / stddev_pop(quarter) OVER () ELSE 0.0 END AS quarter_z, CASE WHEN stddev_pop(semester) OVER () > 0 THEN (semester - avg(semester) OVER ()) / stddev_pop(semester) OVER () ELSE 0.0 END AS semester_z, CASE WHEN stddev_pop(peak_season) OVER () > 0 THEN (peak_season - avg(peak_season) OVER ()) / stddev_pop(peak_season) OVER () ELSE 0.0 END AS peak_season_z
FROM calendar
