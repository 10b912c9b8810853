SELECT state, max(week) AS latest_week, (newest - max(week))::INT AS days_behind, max(snapshot_at) AS last_snapshot,
       count(DISTINCT fips_code) AS counties, count(DISTINCT fips_code) FILTER (week = newest) AS current_counties
FROM (SELECT *, max(week) OVER () AS newest FROM {{keyed_admissions}} WHERE state <> '')
GROUP BY state, newest
