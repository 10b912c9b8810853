SELECT file_name, first(file_name) OVER (PARTITION BY content ORDER BY modified_at, file_name) AS original,
       len(records)::INT AS records
FROM {{json_files}}
WHERE len(records) > 0
QUALIFY file_name <> original
