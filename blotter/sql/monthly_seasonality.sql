-- layers: insight
g AS (SELECT CAST(month(occurred_at) AS INTEGER) AS month, count(*) AS count FROM ins GROUP BY 1),
s AS (SELECT coalesce(sum(count) FILTER (WHERE month IN (6, 7, 8)), 0) AS su,
             coalesce(sum(count) FILTER (WHERE month IN (12, 1, 2)), 0) AS wi FROM g)
SELECT month, CAST(count AS BIGINT) AS count,
       month = (SELECT month FROM g ORDER BY count DESC, month LIMIT 1) AS is_peak,
       month = (SELECT month FROM g ORDER BY count, month LIMIT 1) AS is_low,
       CASE WHEN wi = 0 THEN NULL ELSE CAST(su AS DOUBLE) / wi END AS summer_winter_ratio
FROM g, s ORDER BY month
