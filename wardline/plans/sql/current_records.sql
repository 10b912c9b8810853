SELECT week, record_id, snapshot_at, {{fields}} FROM {{current_admissions}}
