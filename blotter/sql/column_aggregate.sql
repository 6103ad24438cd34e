-- layers: star
x AS (SELECT 1)
SELECT 'count_hours_to_update' AS name, CAST(count(hours_to_update) AS DOUBLE) AS value FROM fact WHERE located
