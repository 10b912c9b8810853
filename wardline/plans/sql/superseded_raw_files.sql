SELECT * FROM {{live_files}}
