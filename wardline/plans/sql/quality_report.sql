SELECT count(*) AS total_rows, count(DISTINCT state) AS states, count(DISTINCT county) AS counties,
       sum((total_adm_all_covid_confirmed IS NULL)::INT)::BIGINT AS null_admissions
FROM served_admissions
