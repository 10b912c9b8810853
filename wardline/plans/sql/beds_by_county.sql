SELECT state, county, sum(beds) AS stacked_pct, avg(beds) AS mean_pct, count(*) AS n_rows, count(beds) AS n_values
FROM (
    SELECT *, if(isfinite(avg_percent_inpatient_beds), avg_percent_inpatient_beds, NULL) AS beds
    FROM served_admissions
)
WHERE state IS NOT NULL
GROUP BY state, county
