WITH files AS {{checked_files}},
checks (check_name, violations) AS (
    SELECT 'raw_present', (count(*) = 0)::BIGINT FROM files
    UNION ALL SELECT 'raw_valid', count(*) FROM files WHERE NOT sound
    UNION ALL SELECT 'raw_fields', coalesce(sum(incomplete), 0)::BIGINT FROM files
    UNION ALL SELECT 'table_filled', (count(*) = 0)::BIGINT FROM served_admissions
    UNION ALL SELECT 'no_null_admissions', count(*) FROM served_admissions WHERE total_adm_all_covid_confirmed IS NULL
    UNION ALL SELECT 'no_corrupt_rows', count(*) FROM (FROM served_admissions WHERE COLUMNS(*) IS NULL)
    UNION ALL SELECT 'counts_match', abs(count(*) - (SELECT count(*) FROM processed_admissions)) FROM served_admissions
)
SELECT *, violations = 0 AS passed FROM checks
