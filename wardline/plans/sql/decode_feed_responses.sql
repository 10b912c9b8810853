SELECT * FROM {{response_records}}
