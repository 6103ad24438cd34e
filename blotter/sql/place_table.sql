-- layers: star
x AS (SELECT 1)
SELECT location_description, count(*) AS count FROM fact WHERE located
GROUP BY location_description ORDER BY count DESC, location_description LIMIT 15
