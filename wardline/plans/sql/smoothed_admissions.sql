SELECT fips_code, week, admissions,
       list_reduce(
           list(admissions::DOUBLE) OVER (PARTITION BY fips_code ORDER BY week), lambda s, x: 0.3 * x + 0.7 * s
       ) AS smoothed
FROM {{current_admissions}}
WHERE admissions >= 0
