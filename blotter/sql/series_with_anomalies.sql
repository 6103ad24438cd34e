-- layers: star
daily AS (SELECT date AS ts, count(*) AS c, count(*) FILTER (WHERE is_arrested) AS a FROM fact GROUP BY date),
st AS (SELECT avg(c) AS m, stddev_samp(c) AS s FROM daily)
SELECT ts, CAST(c AS BIGINT) AS count, CAST(a AS BIGINT) AS arrests,
       coalesce(s > 0 AND abs((c - m) / s) > 3.0, false) AS is_anomaly
FROM daily, st ORDER BY ts
