SELECT state, week, (row_number() OVER (PARTITION BY state, week ORDER BY per_100k DESC, fips_code))::INT AS place,
       fips_code, county, per_100k
FROM (SELECT *, total_adm_all_covid_confirmed_per_100k AS per_100k FROM {{current_admissions}})
WHERE state <> '' AND isfinite(per_100k)
QUALIFY place <= 5
