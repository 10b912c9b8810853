WITH served AS (
    SELECT {{fields}}
    FROM (SELECT {{text_columns}}, {{time_columns}}, {{float_columns}}::FLOAT,
                 health_sa_number::VARCHAR AS health_sa_number
          FROM served_admissions)
),
unmatched AS (
    SELECT 'processed' AS side, * FROM (FROM processed_admissions EXCEPT ALL FROM served)
    UNION ALL
    SELECT 'served', * FROM (FROM served EXCEPT ALL FROM processed_admissions)
)
SELECT side, count(*) AS surplus, {{fields}} FROM unmatched GROUP BY ALL
