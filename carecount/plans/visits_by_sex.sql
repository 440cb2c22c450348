-- Total visits per stored sex value.
SELECT sex, CAST(COALESCE(SUM(visit_count), 0) AS BIGINT) AS total_visits FROM visits GROUP BY sex
