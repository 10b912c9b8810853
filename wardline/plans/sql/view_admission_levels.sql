SELECT county, admissions_covid_confirmed_level, total_adm_all_covid_confirmed
FROM {{dashboard_frame}}
WHERE state = 'Aldervane'
