SELECT (row_number() OVER (ORDER BY count(*) DESC, fips_code))::INT AS place, fips_code, count(*) AS estimated_rows,
       (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM (SELECT trim(fips_code, ' ') AS fips_code FROM raw_admissions)
WHERE fips_code <> ''
GROUP BY fips_code
QUALIFY place <= 20
