-- layers: star
seen AS (SELECT DISTINCT district AS v FROM silver WHERE district IS NOT NULL),
ok AS (SELECT DISTINCT district AS a FROM allowed_district WHERE district IS NOT NULL)
SELECT CAST(coalesce(v, a) AS INTEGER) AS district, CASE WHEN a IS NULL THEN 'new' ELSE 'missing' END AS status
FROM seen FULL OUTER JOIN ok ON v = a WHERE v IS NULL OR a IS NULL ORDER BY district
