-- layers: insight
g AS (SELECT location_description, count(*) AS total, count(*) FILTER (WHERE arrest) AS arrests FROM ins WHERE location_description IS NOT NULL GROUP BY location_description),
r AS (SELECT *, CAST(CASE WHEN 2 * ((1000 * arrests) % total) > total THEN (1000 * arrests) // total + 1 WHEN 2 * ((1000 * arrests) % total) < total THEN (1000 * arrests) // total ELSE (1000 * arrests) // total + ((1000 * arrests) // total) % 2 END AS DOUBLE) / 10 AS arrest_rate FROM g WHERE total >= 100)
SELECT CAST(row_number() OVER (ORDER BY arrest_rate DESC, location_description) AS INTEGER) AS rank,
       location_description, CAST(total AS BIGINT) AS total, CAST(arrests AS BIGINT) AS arrests, arrest_rate
FROM r ORDER BY rank LIMIT 8
