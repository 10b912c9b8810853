SELECT state, county, report_date, total_adm_all_covid_confirmed, avg_percent_inpatient_beds
FROM served_admissions
ORDER BY report_date DESC NULLS LAST, 1 NULLS LAST, 2 NULLS LAST, 4 NULLS LAST, 5 NULLS LAST
LIMIT 50
