-- layers: star
seen AS (SELECT DISTINCT district AS v FROM silver WHERE district IS NOT NULL),
ok AS (SELECT DISTINCT district AS a FROM allowed_district WHERE district IS NOT NULL)
SELECT CAST(a AS INTEGER) AS district, false AS is_new FROM ok
UNION ALL
SELECT CAST(v AS INTEGER), true FROM seen WHERE v NOT IN (SELECT a FROM ok)
ORDER BY district
