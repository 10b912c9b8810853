SELECT state, week, count(*) AS counties, count(admissions) AS reporting, sum(admissions)::BIGINT AS admissions,
       1e5 * sum(admissions) FILTER (county_population > 0)
           / sum(county_population) FILTER (county_population > 0 AND admissions IS NOT NULL) AS per_100k
FROM {{current_admissions}}
GROUP BY state, week
