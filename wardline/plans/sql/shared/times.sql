-- The date columns read as times. A bare year or month is its first instant.
CASE WHEN regexp_full_match({{time_columns}}, ' *\d{4}(-\d\d)? *')
     THEN try_cast(left(trim({{time_columns}}) || '-01-01', 10) AS TIMESTAMPTZ)
     WHEN regexp_full_match({{time_columns}}, ' *\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)?)? *')
     THEN try_cast(trim({{time_columns}}) AS TIMESTAMPTZ)
END
