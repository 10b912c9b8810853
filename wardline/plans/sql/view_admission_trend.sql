SELECT week_end_date, total_adm_all_covid_confirmed FROM {{dashboard_frame}} WHERE state = 'Aldervane'
