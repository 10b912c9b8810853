COLUMNS('^(state|county|fips_code|health_sa_name|.*_level)$')
