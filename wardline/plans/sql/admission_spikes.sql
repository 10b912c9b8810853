WITH series AS (FROM {{current_admissions}} WHERE admissions IS NOT NULL)
SELECT now.fips_code, now.week, now.admissions, median(other.admissions::DOUBLE) AS baseline, count(*) AS neighbours
FROM series AS now
JOIN series AS other ON other.fips_code = now.fips_code AND abs(other.week - now.week) BETWEEN 1 AND 28
GROUP BY 1, 2, 3
HAVING neighbours >= 4 AND now.admissions > 3 * baseline + 10
