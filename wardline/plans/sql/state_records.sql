SELECT state, county, week_end_date, total_adm_all_covid_confirmed, avg_percent_inpatient_beds,
       admissions_covid_confirmed_level
FROM served_admissions
WHERE state = 'Aldervane'
