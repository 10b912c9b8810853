WITH versions AS (
    SELECT week, admissions, snapshot_at,
           lead(snapshot_at) OVER (PARTITION BY fips_code, week ORDER BY snapshot_at) AS until
    FROM {{snapshot_admissions}}
)
SELECT as_of, week, count(*) AS counties, count(admissions) AS reporting, sum(admissions)::BIGINT AS admissions
FROM (SELECT DISTINCT snapshot_at AS as_of FROM versions)
JOIN versions ON snapshot_at <= as_of AND as_of < coalesce(until, 'infinity')
GROUP BY as_of, week
