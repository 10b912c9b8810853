SELECT * FROM {{dashboard_frame}}
