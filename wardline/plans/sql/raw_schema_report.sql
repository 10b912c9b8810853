WITH kinds AS (
    SELECT name,
           CASE WHEN type = 'NULL' OR value = '""' THEN NULL
                WHEN type IN ('BIGINT', 'UBIGINT') AND try_cast(value::VARCHAR AS BIGINT) IS NOT NULL THEN 'bigint'
                WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'double'
                WHEN type = 'OBJECT' THEN 'struct'
                WHEN type = 'VARCHAR' THEN 'string'
                ELSE lower(type)
           END AS kind
    FROM {{file_members}}
    UNION ALL
    SELECT '_corrupt_record', 'string' FROM {{json_files}} WHERE corrupt
)
SELECT name AS column_name,
       CASE WHEN min(kind) = max(kind) THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string'
       END AS data_type,
       true AS nullable
FROM kinds
GROUP BY name
