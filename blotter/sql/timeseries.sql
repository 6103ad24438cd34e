-- layers: star
x AS (SELECT 1)
SELECT date AS ts, count(*) AS count, count(*) FILTER (WHERE is_arrested) AS arrests
FROM fact GROUP BY date ORDER BY ts
