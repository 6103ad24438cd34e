-- layers: star
g AS (SELECT count(*) FILTER (WHERE is_domestic) AS t, count(*) FILTER (WHERE NOT is_domestic) AS f FROM fact)
SELECT CAST(t AS BIGINT) AS true_count, CAST(f AS BIGINT) AS false_count,
       CASE WHEN t + f = 0 THEN 0.0 ELSE 100.0 * t / (t + f) END AS true_pct,
       CASE WHEN t + f = 0 THEN 0.0 ELSE 100.0 * f / (t + f) END AS false_pct
FROM g
