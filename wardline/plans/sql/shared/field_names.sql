['state', 'county', 'fips_code', 'county_population', 'health_sa_name', 'health_sa_number',
 'health_sa_population', 'report_date', 'week_end_date', 'mmwr_report_week', 'mmwr_report_year',
 'total_adm_all_covid_confirmed', 'total_adm_all_covid_confirmed_per_100k',
 'total_adm_all_covid_confirmed_level', 'admissions_covid_confirmed', 'admissions_covid_confirmed_level',
 'avg_percent_inpatient_beds', 'avg_percent_inpatient_beds_level', 'abs_chg_avg_percent_inpatient',
 'avg_percent_staff_icu_beds', 'avg_percent_staff_icu_beds_level', 'abs_chg_avg_percent_staff']
