WITH high AS (
    SELECT *, lag(week) OVER (PARTITION BY fips_code ORDER BY week) IS DISTINCT FROM week - 7 AS starts
    FROM {{current_admissions}}
    WHERE level = 'High' AND dayname(week) = 'Saturday'
)
SELECT fips_code, min(week) AS first_week, max(week) AS last_week, count(*) AS weeks,
       sum(admissions)::BIGINT AS admissions
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY fips_code ORDER BY week) AS streak FROM high)
GROUP BY fips_code, streak
