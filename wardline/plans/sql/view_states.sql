SELECT DISTINCT state FROM {{dashboard_frame}}
