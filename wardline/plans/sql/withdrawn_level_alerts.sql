WITH published AS (
    SELECT fips_code, week, snapshot_at, level FROM {{keyed_admissions}}
    QUALIFY row_number() OVER (PARTITION BY fips_code, week, snapshot_at ORDER BY record_id DESC) = 1
), moments AS (
    SELECT fips_code, week, snapshot_at FROM published UNION SELECT fips_code, week + 7, snapshot_at FROM published
), states AS (
    SELECT m.*, own.level, earlier.level AS previous_level,
           coalesce(own.level = 'High' AND earlier.level IN ('Low', 'Medium'), false) AS stands
    FROM moments m
    ASOF LEFT JOIN published own
        ON own.fips_code = m.fips_code AND own.week = m.week AND m.snapshot_at >= own.snapshot_at
    ASOF LEFT JOIN published earlier
        ON earlier.fips_code = m.fips_code AND earlier.week + 7 = m.week AND m.snapshot_at >= earlier.snapshot_at
), turns AS (
    SELECT * FROM states QUALIFY stands <> lag(stands, 1, false) OVER (PARTITION BY fips_code, week ORDER BY snapshot_at)
)
SELECT fips_code, week, lag(snapshot_at) OVER (PARTITION BY fips_code, week ORDER BY snapshot_at) AS raised_at,
       snapshot_at AS withdrawn_at, level, previous_level,
       count(*) OVER (PARTITION BY fips_code, week) % 2 = 1 AS stands_again
FROM turns
QUALIFY NOT stands
