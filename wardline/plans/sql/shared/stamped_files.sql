(
    SELECT *, ends_with(file_name, '.json') AS is_json,
           try_strptime(regexp_extract(file_name, '_(\d{8}_\d{6})\.json$', 1), '%Y%m%d_%H%M%S')::TIMESTAMPTZ
               AS snapshot_at
    FROM raw_files
)
