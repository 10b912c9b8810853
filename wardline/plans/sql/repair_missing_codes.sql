WITH named AS (SELECT record_id, nullif(trim(COLUMNS('^(state|county|fips_code)$'), ' '), '') FROM raw_admissions),
votes AS (
    SELECT state, county, fips_code, count(*) AS votes, sum(count(*)) OVER (PARTITION BY state, county) AS donors
    FROM named WHERE fips_code IS NOT NULL
    GROUP BY state, county, fips_code
)
SELECT record_id, state, county, max(votes.fips_code) FILTER (2 * votes > donors) AS fips_code,
       coalesce(max(donors), 0)::BIGINT AS donors
FROM named LEFT JOIN votes USING (state, county)
WHERE named.fips_code IS NULL
GROUP BY record_id, state, county
