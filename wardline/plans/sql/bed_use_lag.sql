WITH series AS {{current_admissions}},
shares AS (
    SELECT fips_code, week, 'beds' AS measure, avg_percent_inpatient_beds AS share FROM series
    UNION ALL
    SELECT fips_code, week, 'icu', avg_percent_staff_icu_beds FROM series
),
rates AS (SELECT state, fips_code, week, total_adm_all_covid_confirmed_per_100k AS rate FROM series)
SELECT state, measure, ((shares.week - rates.week) // 7)::INT AS lag_weeks, count(*) AS pairs,
       if(count(DISTINCT rate) > 1 AND count(DISTINCT share) > 1, corr(rate, share), NULL) AS correlation
FROM rates JOIN shares USING (fips_code)
WHERE shares.week - rates.week IN (0, 7, 14, 21, 28) AND rate BETWEEN 0 AND 100000 AND share BETWEEN 0 AND 100
GROUP BY ALL
