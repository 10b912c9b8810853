SELECT record_id, snapshot_at, abs_chg_avg_percent_inpatient, admissions_covid_confirmed,
       admissions_covid_confirmed_level, avg_percent_inpatient_beds, avg_percent_inpatient_beds_level, county,
       county_population, fips_code, health_sa_number, mmwr_report_week, mmwr_report_year, report_date, state,
       total_adm_all_covid_confirmed, total_adm_all_covid_confirmed_level, total_adm_all_covid_confirmed_per_100k,
       week_end_date, footnote, location
FROM (SELECT record_id, snapshot_at, footnote, location, {{cleaned_columns}} FROM early_admissions)
