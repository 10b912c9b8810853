SELECT county, avg_percent_inpatient_beds FROM {{dashboard_frame}} WHERE state = 'Aldervane'
