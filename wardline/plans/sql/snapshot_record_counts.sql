SELECT snapshot_at, strftime(snapshot_at, '%Y%m%d_%H%M%S') AS snapshot, count(*) AS records,
       count(DISTINCT nullif(trim(fips_code, ' '), '')) AS counties,
       count(*) - lag(count(*)) OVER (ORDER BY snapshot_at) AS record_change
FROM raw_admissions
GROUP BY snapshot_at
