-- layers: star
daily AS (SELECT date AS ts, count(*) AS c FROM fact GROUP BY date),
st AS (SELECT min(c) AS lo, max(c) AS hi FROM daily)
SELECT ts, CAST(c AS BIGINT) AS count,
       CAST(c - lo AS DOUBLE) / CAST(CASE WHEN hi = lo THEN 1 ELSE hi - lo END AS DOUBLE) AS scaled
FROM daily, st ORDER BY ts
