unnest(json_transform(record, '{
    "state":"VARCHAR", "county":"VARCHAR", "fips_code":"VARCHAR", "county_population":"VARCHAR",
    "health_sa_name":"VARCHAR", "health_sa_number":"VARCHAR", "health_sa_population":"VARCHAR",
    "report_date":"VARCHAR", "week_end_date":"VARCHAR", "mmwr_report_week":"VARCHAR",
    "mmwr_report_year":"VARCHAR", "total_adm_all_covid_confirmed":"VARCHAR",
    "total_adm_all_covid_confirmed_per_100k":"VARCHAR", "total_adm_all_covid_confirmed_level":"VARCHAR",
    "admissions_covid_confirmed":"VARCHAR", "admissions_covid_confirmed_level":"VARCHAR",
    "avg_percent_inpatient_beds":"VARCHAR", "avg_percent_inpatient_beds_level":"VARCHAR",
    "abs_chg_avg_percent_inpatient":"VARCHAR", "avg_percent_staff_icu_beds":"VARCHAR",
    "avg_percent_staff_icu_beds_level":"VARCHAR", "abs_chg_avg_percent_staff":"VARCHAR"
}'))
