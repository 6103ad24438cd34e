-- layers: star
grid AS (SELECT CAST(d AS INTEGER) AS dow, CAST(h AS INTEGER) AS hour FROM range(0, 7) AS a(d), range(0, 24) AS b(h)),
counts AS (SELECT dow, hour, count(*) AS n FROM fact GROUP BY dow, hour)
SELECT g.dow, g.hour, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN counts c ON g.dow = c.dow AND g.hour = c.hour ORDER BY g.dow, g.hour
