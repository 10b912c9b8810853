WITH frame (state, county, week_end_date, admissions, beds, admission_level) AS {{dashboard_frame}},
chosen AS (FROM frame WHERE state = 'Aldervane')
SELECT view_name, state, county, week_end_date, admissions, beds, admission_level
FROM (
    SELECT DISTINCT 'states' AS view_name, state FROM frame
    UNION ALL BY NAME SELECT 'trend' AS view_name, state, week_end_date, admissions FROM chosen
    UNION ALL BY NAME SELECT 'beds' AS view_name, state, county, beds FROM chosen
    UNION ALL BY NAME SELECT 'levels' AS view_name, state, county, admission_level, admissions FROM chosen
)
