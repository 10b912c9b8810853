SELECT ['state_year', 'state', 'year', 'all'][grouping(state, mmwr_report_year) + 1] AS grain, state,
       mmwr_report_year AS report_year, count(*) AS county_weeks, count(DISTINCT fips_code) AS counties,
       sum(admissions)::BIGINT AS admissions
FROM {{current_admissions}}
GROUP BY CUBE (state, mmwr_report_year)
