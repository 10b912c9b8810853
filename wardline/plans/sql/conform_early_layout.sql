SELECT record_id, {{fields}}
FROM (
    SELECT record_id, {{declared_columns}} FROM early_admissions
    UNION ALL BY NAME
    SELECT * FROM served_admissions WHERE false
)
