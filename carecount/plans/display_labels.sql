-- Period, demographic, location, facility, service and record labels of each visit.
SELECT v.visit_id,
       CASE WHEN v.year IS NOT NULL AND v.month IS NOT NULL THEN printf('%02d/%d', v.month, v.year) END AS period_label,
       concat_ws(', ', v.sex, v.age_group) AS demographic_label,
       NULLIF(concat_ws(', ', NULLIF(v.district, ''), NULLIF(v.province, ''), NULLIF(v.region, '')), '') AS location_label,
       f.facility_name || ' (Nivel ' || f.facility_level || ')' AS facility_label,
       CASE WHEN s.service_id IS NULL THEN NULL
            WHEN s.service_category IS NULL OR s.service_category = '' THEN s.service_name
            ELSE s.service_name || ' (' || s.service_category || ')' END AS service_label,
       'Atención id: ' || CAST(v.visit_id AS VARCHAR) || ' en ' || CAST(v.month AS VARCHAR) || '/' || CAST(v.year AS VARCHAR) AS record_label
FROM visits v
LEFT JOIN facilities f ON v.facility_id = f.facility_id
LEFT JOIN services s ON v.service_id = s.service_id
