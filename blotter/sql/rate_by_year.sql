-- layers: insight
g AS (SELECT year, count(*) AS total, count(*) FILTER (WHERE arrest) AS arrests FROM ins  GROUP BY year),
r AS (SELECT *, CAST(CASE WHEN 2 * ((1000 * arrests) % total) > total THEN (1000 * arrests) // total + 1 WHEN 2 * ((1000 * arrests) % total) < total THEN (1000 * arrests) // total ELSE (1000 * arrests) // total + ((1000 * arrests) // total) % 2 END AS DOUBLE) / 10 AS arrest_rate FROM g)
SELECT year, CAST(total AS BIGINT) AS total, CAST(arrests AS BIGINT) AS arrests, arrest_rate,
       year = (SELECT year FROM r ORDER BY arrest_rate, year LIMIT 1) AS is_lowest,
       year = (SELECT year FROM r ORDER BY arrest_rate DESC, year LIMIT 1) AS is_highest
FROM r ORDER BY year
