WITH plain AS (
    SELECT state, count(*) AS total_rows, sum(total_adm_all_covid_confirmed)::BIGINT AS summed_admissions,
           count(*) FILTER (coalesce(trim(fips_code, ' '), '') = '' OR week_end_date IS NULL) AS keyless_rows
    FROM served_admissions
    GROUP BY state
), latest AS (
    SELECT state, total_adm_all_covid_confirmed AS latest
    FROM served_admissions
    WHERE trim(fips_code, ' ') <> '' AND week_end_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trim(fips_code, ' '), week_end_date::DATE
        ORDER BY report_date DESC NULLS LAST, latest DESC NULLS LAST, state DESC NULLS LAST
    ) = 1
), once AS (
    SELECT state, count(*) AS weeks, sum(latest)::BIGINT AS admissions FROM latest GROUP BY state
)
SELECT plain.state, total_rows, keyless_rows, coalesce(weeks, 0) AS county_weeks, summed_admissions, admissions,
       if(admissions > 0, summed_admissions / admissions, NULL) AS inflation
FROM plain LEFT JOIN once ON plain.state IS NOT DISTINCT FROM once.state
