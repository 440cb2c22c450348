-- Metrics of the train-mean predictor per split.
WITH training AS (
  SELECT v.visit_id, v.year, v.month, v.region, v.province, v.district, v.sex, v.age_group,
         f.facility_level,
         CASE WHEN s.service_category IS NULL OR s.service_category = '' THEN 'GENERAL' ELSE s.service_category END AS service_category,
         p.plan_name, v.visit_count
  FROM visits v
  JOIN plans p ON v.plan_id = p.plan_id
  JOIN facilities f ON v.facility_id = f.facility_id
  JOIN services s ON v.service_id = s.service_id
), labelled AS (
  SELECT CAST(visit_count AS DOUBLE) AS label,
         CASE WHEN CAST(('0x' || substr(md5('split:42:' || CAST(visit_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END AS split
  FROM training WHERE visit_count IS NOT NULL),
mean_train AS (SELECT avg(label) AS m FROM labelled WHERE split = 'train'),
stats AS (
  SELECT split, COUNT(*) AS rows, avg((m - label) * (m - label)) AS mse, avg(abs(m - label)) AS mae, var_pop(label) AS v
  FROM labelled, mean_train GROUP BY split)
SELECT split, CAST(rows AS BIGINT) AS rows,
       CASE WHEN v > 0 THEN 1 - mse / v WHEN mse = 0 THEN 1.0 ELSE 0.0 END AS r2,
       sqrt(mse) AS rmse, mae
FROM stats
