SELECT record_id, snapshot_at, {{fields}} FROM {{cleaned_admissions}}
