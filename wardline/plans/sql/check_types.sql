WITH types AS (
    SELECT column_name, store,
           replace(replace(lower(column_type), 'varchar', 'string'), ' with time zone', '') AS data_type
    FROM (SELECT *, 'served' AS store FROM (DESCRIBE served_admissions)
          UNION ALL SELECT *, 'processed' FROM (DESCRIBE processed_admissions))
),
cells AS (
    SELECT unnest({{field_names}}) AS column_name, unnest(raw) AS text,
           unnest(list_value(UNPACK(COLUMNS({{field_names}})::VARCHAR))) AS value
    FROM (SELECT raw, {{fields}} FROM {{declared_admissions}})
)
SELECT column_name, served.data_type AS expected, processed.data_type AS actual,
       count(*) FILTER (text IS NOT NULL AND value IS NULL) AS failed_casts,
       count(*) FILTER (expected = 'bigint' AND actual = 'float'
                        AND try_cast(value AS BIGINT)::FLOAT::HUGEINT <> try_cast(value AS BIGINT)) AS rounded_values
FROM (FROM types WHERE store = 'served') AS served
JOIN (FROM types WHERE store = 'processed') AS processed USING (column_name)
LEFT JOIN cells USING (column_name)
GROUP BY 1, 2, 3
