SELECT fips_code, state, county, week_end_date, admissions_covid_confirmed_level, total_adm_all_covid_confirmed
FROM served_admissions
WHERE fips_code <> '' AND week_end_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY fips_code
    ORDER BY week_end_date DESC, report_date DESC NULLS LAST, total_adm_all_covid_confirmed DESC NULLS LAST,
             admissions_covid_confirmed_level DESC NULLS LAST, state DESC NULLS LAST, county DESC NULLS LAST
) = 1
