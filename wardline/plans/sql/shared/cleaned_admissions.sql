(SELECT record_id, snapshot_at, {{cleaned_columns}} FROM raw_admissions)
