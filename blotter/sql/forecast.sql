-- layers: star
daily AS (SELECT date AS ts, count(*) AS c FROM fact GROUP BY date),
st AS (SELECT avg(c) AS m, coalesce(stddev_samp(c), 0) AS s, max(ts) AS last FROM daily)
SELECT ts, 'history' AS kind, CAST(c AS BIGINT) AS count, CAST(NULL AS BIGINT) AS yhat,
       CAST(NULL AS BIGINT) AS yhat_lower, CAST(NULL AS BIGINT) AS yhat_upper
FROM daily
UNION ALL
SELECT CAST(last + CAST(i AS INTEGER) AS DATE), 'forecast', NULL, CAST(round_even(m, 0) AS BIGINT),
       CAST(greatest(0, round_even(m - s, 0)) AS BIGINT), CAST(round_even(m + s, 0) AS BIGINT)
FROM st, range(1, 15) AS t(i) WHERE last IS NOT NULL
ORDER BY ts
