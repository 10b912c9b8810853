SELECT file_name, strlen(content) AS size_bytes, modified_at, is_json, snapshot_at,
       date_diff('second', snapshot_at, date_trunc('second', modified_at)) AS delay_seconds
FROM {{stamped_files}}
