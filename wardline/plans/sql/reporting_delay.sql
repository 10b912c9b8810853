WITH first_rows AS (
    SELECT state, (snapshot_at::DATE - week)::INT AS days FROM {{keyed_admissions}}
    QUALIFY row_number() OVER (PARTITION BY fips_code, week ORDER BY snapshot_at, record_id) = 1
)
SELECT state, count(*) AS county_weeks, avg(days) AS mean_days,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(95 * count(*) + 99) // 100] AS p95_days,
       max(days) AS max_days
FROM first_rows
GROUP BY state
