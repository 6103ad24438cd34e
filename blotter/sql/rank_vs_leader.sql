-- layers: star
top AS (SELECT location_description, count(*) AS count FROM fact WHERE located
        GROUP BY location_description ORDER BY count DESC, location_description LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY count DESC, location_description) AS INTEGER) AS position,
       location_description, CAST(count AS BIGINT) AS count,
       100.0 * count / max(count) OVER () AS pct_of_leader
FROM top ORDER BY position
