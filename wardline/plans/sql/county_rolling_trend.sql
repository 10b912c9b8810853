WITH series AS {{current_admissions}},
rolled AS (
    SELECT now.fips_code, now.week, now.admissions,
           max(past.admissions) FILTER (past.week = now.week - 7) AS previous,
           count(past.admissions) AS weeks_used, avg(past.admissions) AS mean_4_weeks
    FROM series AS now
    JOIN series AS past ON past.fips_code = now.fips_code AND past.week BETWEEN now.week - 27 AND now.week
    GROUP BY 1, 2, 3
)
SELECT fips_code, week, admissions, previous,
       if(previous > 0, 100 * (admissions::DOUBLE - previous) / previous, NULL) AS change_pct, weeks_used, mean_4_weeks
FROM rolled
