-- layers: star
daily AS (SELECT date AS ts, count(*) AS c FROM fact GROUP BY date),
st AS (SELECT avg(c) AS m, stddev_samp(c) AS s FROM daily)
SELECT ts, CAST(c AS BIGINT) AS count, round((c - m) / s, 2) AS zscore
FROM daily, st WHERE s > 0 AND abs((c - m) / s) > 3.0 ORDER BY ts
