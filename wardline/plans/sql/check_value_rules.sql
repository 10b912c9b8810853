WITH dated AS (
    SELECT *, week_end_date::DATE - dayofweek(week_end_date::DATE)::INT + 3 AS wednesday FROM {{declared_admissions}}
),
verdicts AS (
    SELECT record_id,
           total_adm_all_covid_confirmed < 0 AS negative_admissions,
           county_population <= 0 AS bad_population,
           (isfinite(avg_percent_inpatient_beds) AND avg_percent_inpatient_beds NOT BETWEEN 0 AND 100)
               OR (isfinite(avg_percent_staff_icu_beds) AND avg_percent_staff_icu_beds NOT BETWEEN 0 AND 100)
               AS percent_range,
           report_date < week_end_date AS report_before_week,
           dayname(week_end_date) <> 'Saturday' AS not_saturday,
           mmwr_report_year <> year(wednesday) OR mmwr_report_week <> (dayofyear(wednesday) + 6) // 7 AS epi_week,
           county_population > 0 AND isfinite(total_adm_all_covid_confirmed_per_100k)
               AND abs(total_adm_all_covid_confirmed_per_100k
                       - 1e5 * total_adm_all_covid_confirmed / county_population) > 0.1 AS rate_mismatch
    FROM dated
)
SELECT record_id, rule_name
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE record_id) INTO NAME rule_name VALUE broken)
WHERE broken
