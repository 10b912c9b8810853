(
    -- Every raw file. Those that are sound and stamped have their records counted, and those that no later one replaces.
    WITH counted AS (
        SELECT file_name, len(records) AS records FROM {{json_files}} WHERE snapshot_at IS NOT NULL
    ), replaced AS (
        SELECT file_name
        FROM (SELECT file_name, snapshot_at, {{cleaned_columns}} FROM {{file_records}})
        WHERE fips_code <> '' AND week_end_date IS NOT NULL
        QUALIFY snapshot_at < max(snapshot_at) OVER (PARTITION BY fips_code, week_end_date::DATE)
    )
    SELECT file_name, records, records - coalesce(n_replaced, 0) AS live_records,
           coalesce(live_records = 0, false) AS superseded
    FROM raw_files
    LEFT JOIN counted USING (file_name)
    LEFT JOIN (SELECT file_name, count(*) AS n_replaced FROM replaced GROUP BY file_name) USING (file_name)
)
