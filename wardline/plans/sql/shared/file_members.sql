(
    -- Every top-level field of every record, with its JSON value.
    SELECT snapshot_at, member.key AS name, member.value, member.type
    FROM (SELECT snapshot_at, unnest(records) AS record FROM {{json_files}}), json_each(record) AS member
)
