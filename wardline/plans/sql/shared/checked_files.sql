(
    SELECT file_name, coalesce(len(records), 0) AS records, corrupt, records IS NOT NULL AS sound,
           coalesce(len(list_filter(
               records, lambda record: list_count(json_extract_string(record, {{field_names}})) < 22
           )), 0) AS incomplete
    FROM {{json_files}}
)
