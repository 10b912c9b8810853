WITH converted AS (
    SELECT *, list_value(UNPACK(COLUMNS({{field_names}})::VARCHAR)) AS typed
    FROM (SELECT record_id, raw, {{fields}} FROM {{declared_admissions}})
)
SELECT record_id,
       CASE WHEN list_count(raw) = 0 THEN 'all_null'
            ELSE list_filter({{field_names}}, lambda name, i: trim(raw[i], ' ') <> '' AND typed[i] IS NULL)[1]
       END AS rejected_for,
       {{fields}}
FROM converted
