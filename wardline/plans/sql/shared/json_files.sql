(
    SELECT *, records IS NULL AND NOT regexp_full_match(content, '[ \t\r\n]*') AS corrupt
    FROM (SELECT *, {{records_of_content}} AS records FROM {{stamped_files}} WHERE is_json)
)
