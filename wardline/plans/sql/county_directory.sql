WITH entries AS (
    SELECT fips_code,
           last(state ORDER BY week, snapshot_at, record_id) FILTER (state <> '') AS state,
           last(county ORDER BY week, snapshot_at, record_id) FILTER (county <> '') AS county,
           last(county_population ORDER BY week, snapshot_at, record_id)
               FILTER (county_population IS NOT NULL) AS county_population,
           last(health_sa_number ORDER BY week, snapshot_at, record_id)
               FILTER (health_sa_number IS NOT NULL) AS health_sa_number,
           min(week) AS first_week, max(week) AS last_week, count(DISTINCT nullif(county, '')) AS names
    FROM {{keyed_admissions}}
    GROUP BY fips_code
)
SELECT *, if(county IS NULL, 0, count(*) OVER (PARTITION BY county) - 1) AS namesakes FROM entries
