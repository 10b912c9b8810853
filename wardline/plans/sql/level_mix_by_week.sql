SELECT week, count(*) FILTER (level = 'Low') AS low_counties, count(*) FILTER (level = 'Medium') AS medium_counties,
       count(*) FILTER (level = 'High') AS high_counties,
       count(*) - low_counties - medium_counties - high_counties AS other_counties,
       sum(if(level = 'High', county_population, 0)) FILTER (county_population > 0)
           / sum(county_population) FILTER (county_population > 0) AS high_population_share
FROM {{current_admissions}}
GROUP BY week
