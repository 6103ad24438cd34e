-- layers: star
g AS (SELECT type, CASE WHEN type IS NULL THEN NULL ELSE iucr END AS code, count(*) AS n,
             count(*) FILTER (WHERE arrest) AS a, sum(hours_to_update) AS hs, count(hours_to_update) AS hn
      FROM fact WHERE located GROUP BY 1, 2)
SELECT type AS primary_type, code AS iucr, CAST(n AS BIGINT) AS total_crimes, CAST(a AS BIGINT) AS total_arrests,
       CAST((2000 * a + n) // (2 * n) AS DOUBLE) / 10 AS arrest_rate_pct,
       CASE WHEN hn = 0 THEN NULL ELSE CAST((20 * hs + hn) // (2 * hn) AS DOUBLE) / 10 END AS avg_hours_to_update
FROM g ORDER BY total_crimes DESC, primary_type, iucr
