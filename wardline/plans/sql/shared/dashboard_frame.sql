(
    SELECT state, county, week_end_date, total_adm_all_covid_confirmed, avg_percent_inpatient_beds,
           admissions_covid_confirmed_level
    FROM served_admissions
    ORDER BY week_end_date DESC NULLS LAST, 1 NULLS LAST, 2 NULLS LAST, 4 NULLS LAST, 5 NULLS LAST, 6 NULLS LAST
    LIMIT 1000
)
