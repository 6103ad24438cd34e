-- layers: insight
g AS (SELECT CAST(hour(occurred_at) AS INTEGER) AS hour, count(*) AS count FROM ins GROUP BY 1),
s AS (SELECT sum(count) AS n, sum(count) FILTER (WHERE hour IN (22, 23, 0, 1, 2)) AS night,
             sum(count) FILTER (WHERE hour BETWEEN 10 AND 14) AS midday FROM g)
SELECT hour, CAST(count AS BIGINT) AS count,
       hour = (SELECT hour FROM g ORDER BY count DESC, hour LIMIT 1) AS is_peak,
       hour = (SELECT hour FROM g ORDER BY count, hour LIMIT 1) AS is_low,
       CAST(coalesce(night, 0) AS BIGINT) AS night_count, 100.0 * coalesce(night, 0) / n AS night_pct,
       CAST(coalesce(midday, 0) AS BIGINT) AS midday_count, 100.0 * coalesce(midday, 0) / n AS midday_pct
FROM g, s ORDER BY hour
