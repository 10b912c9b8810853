(
    -- The raw zone's records as text. A corrupt file gives one row of nulls.
    SELECT file_name, snapshot_at, corrupt, {{record_fields}}
    FROM (SELECT *, unnest(if(corrupt, ['{}'::JSON], records)) AS record FROM {{json_files}})
)
