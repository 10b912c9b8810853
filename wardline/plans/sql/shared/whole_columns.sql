COLUMNS('_population$|^health_sa_number$|^mmwr_|^total_adm_all_covid_confirmed$')
