COLUMNS('_per_100k$|^admissions_covid_confirmed$|_beds$|^abs_chg_')
