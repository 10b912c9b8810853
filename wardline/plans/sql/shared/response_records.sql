(
    SELECT response_id, ordinal::INT AS ordinal, {{record_fields}}
    FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS ordinal FROM {{parsed_responses}})
)
