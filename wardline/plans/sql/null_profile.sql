SELECT column_name, total_rows - filled AS nulls, total_rows
FROM (
    UNPIVOT (SELECT count(COLUMNS(*)), count(*) AS total_rows FROM served_admissions)
    ON COLUMNS(* EXCLUDE total_rows) INTO NAME column_name VALUE filled
)
