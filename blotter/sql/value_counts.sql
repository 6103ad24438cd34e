-- layers: star
g AS (SELECT type AS value, count(*) AS count FROM fact WHERE located GROUP BY type)
SELECT CAST(value AS VARCHAR) AS value, CAST(count AS BIGINT) AS count FROM g
ORDER BY count DESC, value ASC NULLS FIRST LIMIT 20
