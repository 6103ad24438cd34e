-- layers: star
top AS (SELECT type, count(*) AS count FROM fact WHERE type IS NOT NULL GROUP BY type ORDER BY count DESC, type LIMIT 10),
rates AS (SELECT type, count(*) AS total, count(*) FILTER (WHERE is_arrested) AS a FROM fact WHERE type IS NOT NULL GROUP BY type)
SELECT top.type AS primary_type, CAST(top.count AS BIGINT) AS count, coalesce(CAST((2000 * rates.a + rates.total) // (2 * rates.total) AS DOUBLE) / 10, 0.0) AS arrest_rate
FROM top LEFT JOIN rates ON top.type = rates.type ORDER BY count DESC, primary_type
