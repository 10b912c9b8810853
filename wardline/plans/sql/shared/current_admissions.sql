(
    -- The latest record of each county and week.
    SELECT * FROM {{keyed_admissions}}
    QUALIFY row_number() OVER (PARTITION BY fips_code, week ORDER BY snapshot_at DESC, record_id DESC) = 1
)
