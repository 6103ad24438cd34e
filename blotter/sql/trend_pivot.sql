-- layers: star
g AS (SELECT type, date, count(*) AS c FROM fact WHERE type IN ('THEFT', 'BATTERY', 'ASSAULT') GROUP BY type, date)
SELECT date AS ts, map_from_entries(list({'k': type, 'v': CAST(c AS BIGINT)})) AS counts FROM g GROUP BY date ORDER BY ts
