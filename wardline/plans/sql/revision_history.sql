WITH flagged AS (
    SELECT *, row_number() OVER history = 1 OR admissions IS DISTINCT FROM lag(admissions) OVER history AS starts
    FROM {{snapshot_admissions}}
    WINDOW history AS (PARTITION BY fips_code, week ORDER BY snapshot_at)
),
numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY fips_code, week ORDER BY snapshot_at))::INT AS version FROM flagged
)
SELECT fips_code, week, version, admissions, min(snapshot_at) AS valid_from,
       lead(min(snapshot_at)) OVER (PARTITION BY fips_code, week ORDER BY version) AS valid_to, count(*) AS snapshots
FROM numbered
GROUP BY fips_code, week, version, admissions
