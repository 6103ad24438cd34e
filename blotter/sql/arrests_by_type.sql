-- layers: star
g AS (SELECT type, count(*) AS total, count(*) FILTER (WHERE is_arrested) AS a FROM fact WHERE type IS NOT NULL GROUP BY type)
SELECT type AS primary_type, CAST((2000 * a + total) // (2 * total) AS DOUBLE) / 10 AS arrest_rate FROM g ORDER BY primary_type
