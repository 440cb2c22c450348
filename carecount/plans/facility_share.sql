-- Each facility's total visits, share of all visits and rank by total.
WITH per_facility AS (
  SELECT facility_id, CAST(COALESCE(SUM(visit_count), 0) AS BIGINT) AS total_visits FROM visits GROUP BY facility_id),
grand AS (SELECT SUM(total_visits) AS g FROM per_facility)
SELECT p.facility_id, f.facility_code, f.facility_name, p.total_visits,
       CASE WHEN g <> 0 THEN CAST(p.total_visits AS DOUBLE) / g END AS share,
       CAST(row_number() OVER (ORDER BY p.total_visits DESC, p.facility_id ASC) AS INTEGER) AS rank
FROM per_facility p CROSS JOIN grand LEFT JOIN facilities f ON p.facility_id = f.facility_id
