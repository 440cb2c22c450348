-- Total visits per stored age group.
SELECT age_group, CAST(COALESCE(SUM(visit_count), 0) AS BIGINT) AS total_visits FROM visits GROUP BY age_group
