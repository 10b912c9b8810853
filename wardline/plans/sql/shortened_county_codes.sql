WITH spellings AS (
    SELECT state, county, fips_code, count(*) AS records FROM {{declared_admissions}}
    WHERE state <> '' AND county <> '' AND regexp_full_match(fips_code, '[0-9]+')
    GROUP BY ALL
)
SELECT state, county, short.fips_code,
       last(long.fips_code ORDER BY long.records, long.fips_code) AS full_code, short.records
FROM spellings AS short JOIN spellings AS long USING (state, county)
WHERE regexp_full_match(long.fips_code, '0+' || short.fips_code)
GROUP BY state, county, short.fips_code, short.records
