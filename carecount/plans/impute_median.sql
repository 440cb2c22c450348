-- Null counts filled with the exact median of the known counts.
SELECT * REPLACE (COALESCE(CAST(visit_count AS DOUBLE), (SELECT median(visit_count) FROM visits)) AS visit_count) FROM visits
