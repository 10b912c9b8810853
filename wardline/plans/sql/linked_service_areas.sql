WITH RECURSIVE links AS (
    SELECT DISTINCT fips_code, health_sa_number AS area FROM {{declared_admissions}}
    WHERE fips_code <> '' AND health_sa_number IS NOT NULL
),
neighbours AS (SELECT DISTINCT here.area, there.area AS other FROM links AS here JOIN links AS there USING (fips_code)),
reached (area, code) AS (
    SELECT area, min(fips_code) FROM links GROUP BY area
    UNION
    SELECT other, code FROM reached JOIN neighbours USING (area)
),
placed AS (
    SELECT fips_code, area, region
    FROM links JOIN (SELECT area, min(code) AS region FROM reached GROUP BY area) USING (area)
)
SELECT DISTINCT fips_code, region, count(DISTINCT fips_code) OVER regions AS counties,
       count(DISTINCT area) OVER regions AS areas
FROM placed
WINDOW regions AS (PARTITION BY region)
