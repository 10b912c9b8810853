SELECT file_name, records, corrupt, incomplete FROM {{checked_files}}
