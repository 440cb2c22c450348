-- Life-stage category of each age band.
SELECT visit_id, CASE WHEN age_group IN ('00-04', '05-11') THEN 'INFANCIA'
            WHEN age_group = '12-17' THEN 'ADOLESCENCIA'
            WHEN age_group IN ('18-29', '30-59') THEN 'ADULTOS'
            WHEN age_group IN ('60+', '60-69', '70+') THEN 'ADULTOS_MAYORES'
            ELSE 'ADULTOS' END AS age_category FROM visits
