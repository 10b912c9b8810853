SELECT fips_code, week, count(*) AS copies, count(DISTINCT snapshot_at) AS snapshots, count(DISTINCT raw) AS variants,
       count(DISTINCT snapshot_at) FILTER (in_snapshot > 1) AS conflicts
FROM (
    SELECT *, count(DISTINCT raw) OVER (PARTITION BY fips_code, week, snapshot_at) AS in_snapshot
    FROM {{keyed_admissions}}
)
GROUP BY fips_code, week
HAVING count(*) > 1
