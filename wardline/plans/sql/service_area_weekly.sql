SELECT health_sa_number, week, count(*) AS counties, sum(admissions)::BIGINT AS admissions,
       sum(beds * residents) FILTER (isfinite(beds)) / sum(residents) FILTER (isfinite(beds)) AS beds_pct,
       sum(icu * residents) FILTER (isfinite(icu)) / sum(residents) FILTER (isfinite(icu)) AS icu_pct
FROM (
    SELECT *, avg_percent_inpatient_beds AS beds, avg_percent_staff_icu_beds AS icu,
           if(county_population > 0, county_population, NULL) AS residents
    FROM {{current_admissions}}
)
WHERE health_sa_number IS NOT NULL
GROUP BY health_sa_number, week
