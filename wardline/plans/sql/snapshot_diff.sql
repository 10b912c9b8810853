WITH versions AS {{snapshot_admissions}},
snapshots AS (
    SELECT snapshot_at, lag(snapshot_at) OVER (ORDER BY snapshot_at) AS previous_at FROM versions GROUP BY snapshot_at
),
earlier AS (
    SELECT snapshots.snapshot_at, fips_code, week, raw
    FROM snapshots JOIN versions ON versions.snapshot_at = previous_at
),
compared AS (
    SELECT snapshot_at, versions.raw AS new, earlier.raw AS old
    FROM versions FULL JOIN earlier USING (snapshot_at, fips_code, week)
)
SELECT snapshot_at, previous_at,
       count(*) FILTER (old IS NULL) AS added,
       count(*) FILTER (new IS NULL) AS removed,
       count(*) FILTER (old IS NOT NULL AND new IS NOT NULL AND old IS DISTINCT FROM new) AS changed,
       count(*) FILTER (old IS NOT DISTINCT FROM new) AS unchanged
FROM compared JOIN snapshots USING (snapshot_at)
GROUP BY snapshot_at, previous_at
