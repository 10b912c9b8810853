WITH series AS (FROM {{current_admissions}} WHERE dayname(week) = 'Saturday'),
panel AS (
    SELECT fips_code, unnest(generate_series(min(week), max(week), INTERVAL 7 DAYS))::DATE AS week
    FROM series
    GROUP BY fips_code
)
SELECT panel.fips_code, panel.week, known.admissions, known.week AS source_week,
       coalesce(known.week < panel.week, false) AS carried
FROM panel
ASOF LEFT JOIN (FROM series WHERE admissions IS NOT NULL) AS known
    ON known.fips_code = panel.fips_code AND known.week <= panel.week
