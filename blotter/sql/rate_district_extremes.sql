-- layers: insight
g AS (SELECT district, count(*) AS total, count(*) FILTER (WHERE arrest) AS arrests FROM ins WHERE district IS NOT NULL GROUP BY district),
r AS (SELECT *, CAST(CASE WHEN 2 * ((1000 * arrests) % total) > total THEN (1000 * arrests) // total + 1 WHEN 2 * ((1000 * arrests) % total) < total THEN (1000 * arrests) // total ELSE (1000 * arrests) // total + ((1000 * arrests) // total) % 2 END AS DOUBLE) / 10 AS arrest_rate FROM g),
top AS (SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY arrest_rate DESC, district) AS INTEGER) AS rank, * FROM r),
bottom AS (SELECT 'bottom' AS side, CAST(row_number() OVER (ORDER BY arrest_rate, district) AS INTEGER) AS rank, * FROM r)
SELECT side, rank, district, CAST(total AS BIGINT) AS total, CAST(arrests AS BIGINT) AS arrests, arrest_rate
FROM (SELECT * FROM top WHERE rank <= 5 UNION ALL SELECT * FROM bottom WHERE rank <= 5)
ORDER BY side DESC, rank
