SELECT count(*) AS total_records, count(DISTINCT state) AS unique_states,
       min(report_date) AS earliest_date, max(report_date) AS latest_date
FROM served_admissions
