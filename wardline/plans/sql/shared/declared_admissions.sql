(
    -- Every raw record in the declared types, with its unchanged text in the list `raw`.
    SELECT record_id, snapshot_at, raw, {{declared_columns}}
    FROM (SELECT *, [{{fields}}] AS raw FROM raw_admissions)
)
