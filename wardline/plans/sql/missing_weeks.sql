WITH reported AS (SELECT DISTINCT fips_code, week FROM {{keyed_admissions}} WHERE dayname(week) = 'Saturday'),
expected AS (
    SELECT fips_code, unnest(generate_series(min(week), max(week), INTERVAL 7 DAYS))::DATE AS week
    FROM reported
    GROUP BY fips_code
),
missing AS (
    SELECT *, week - 7 * (row_number() OVER (PARTITION BY fips_code ORDER BY week))::INT AS stretch
    FROM (FROM expected EXCEPT FROM reported)
)
SELECT fips_code, min(week) AS first_missing, max(week) AS last_missing, count(*)::INT AS weeks
FROM missing
GROUP BY fips_code, stretch
