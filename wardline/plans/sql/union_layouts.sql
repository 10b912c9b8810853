SELECT 'current' AS layout, * FROM raw_admissions
UNION ALL BY NAME
SELECT 'early' AS layout, * REPLACE (county_population::VARCHAR AS county_population) FROM early_admissions
