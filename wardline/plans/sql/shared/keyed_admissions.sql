(
    -- The records that have a county code and a week.
    SELECT *, week_end_date::DATE AS week, total_adm_all_covid_confirmed AS admissions,
           total_adm_all_covid_confirmed_level AS level
    FROM {{declared_admissions}}
    WHERE fips_code <> '' AND week_end_date IS NOT NULL
)
