-- The feed columns of the source as a refresh cleans them.
trim({{text_columns}}, ' '),
health_sa_number,
CASE WHEN regexp_full_match({{float_columns}}::VARCHAR, {{number_pattern}})
     THEN try_cast({{float_columns}} AS FLOAT)
END,
{{times}}
