-- layers: star
x AS (SELECT 1)
SELECT type AS primary_type, count(*) AS count FROM fact WHERE type IS NOT NULL
GROUP BY type ORDER BY count DESC, primary_type LIMIT 10
