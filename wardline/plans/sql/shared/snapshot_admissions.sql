(
    -- What each snapshot says about each county and week.
    SELECT * FROM {{keyed_admissions}}
    QUALIFY row_number() OVER (PARTITION BY fips_code, week, snapshot_at ORDER BY record_id DESC) = 1
)
