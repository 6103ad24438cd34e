-- layers: insight
g AS (SELECT primary_type, count(*) AS total, count(*) FILTER (WHERE arrest) AS arrests FROM ins  GROUP BY primary_type),
r AS (SELECT *, CAST(CASE WHEN 2 * ((1000 * arrests) % total) > total THEN (1000 * arrests) // total + 1 WHEN 2 * ((1000 * arrests) % total) < total THEN (1000 * arrests) // total ELSE (1000 * arrests) // total + ((1000 * arrests) // total) % 2 END AS DOUBLE) / 10 AS arrest_rate FROM g)
SELECT CAST(row_number() OVER (ORDER BY arrest_rate DESC, primary_type) AS INTEGER) AS rank, primary_type,
       CAST(total AS BIGINT) AS total, CAST(arrests AS BIGINT) AS arrests, arrest_rate
FROM r ORDER BY rank LIMIT 10
