COLUMNS('_population$|^mmwr_|_confirmed$|_per_100k$|_beds$|^abs_chg_')
