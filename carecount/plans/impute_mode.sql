-- Nulls of sex, age group and geography filled with each column's mode.
SELECT * REPLACE (COALESCE(sex, COALESCE((SELECT sex FROM visits WHERE sex IS NOT NULL GROUP BY sex ORDER BY COUNT(*) DESC, sex ASC LIMIT 1), 'DESCONOCIDO')) AS sex, COALESCE(age_group, COALESCE((SELECT age_group FROM visits WHERE age_group IS NOT NULL GROUP BY age_group ORDER BY COUNT(*) DESC, age_group ASC LIMIT 1), 'DESCONOCIDO')) AS age_group, COALESCE(region, COALESCE((SELECT region FROM visits WHERE region IS NOT NULL GROUP BY region ORDER BY COUNT(*) DESC, region ASC LIMIT 1), 'DESCONOCIDO')) AS region, COALESCE(province, COALESCE((SELECT province FROM visits WHERE province IS NOT NULL GROUP BY province ORDER BY COUNT(*) DESC, province ASC LIMIT 1), 'DESCONOCIDO')) AS province, COALESCE(district, COALESCE((SELECT district FROM visits WHERE district IS NOT NULL GROUP BY district ORDER BY COUNT(*) DESC, district ASC LIMIT 1), 'DESCONOCIDO')) AS district) FROM visits
