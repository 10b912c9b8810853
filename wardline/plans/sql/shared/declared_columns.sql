-- The feed columns of the source in their declared types.
trim({{text_columns}}, ' '),
CASE WHEN regexp_full_match({{whole_columns}}::VARCHAR, {{number_pattern}})
      AND try_cast({{whole_columns}} AS DECIMAL(38, 18)) = floor(try_cast({{whole_columns}} AS DECIMAL(38, 18)))
     THEN try_cast(try_cast({{whole_columns}} AS DECIMAL(38, 18)) AS BIGINT)
END,
CASE WHEN regexp_full_match({{fraction_columns}}, {{number_pattern}}) THEN try_cast({{fraction_columns}} AS DOUBLE) END,
{{times}}
