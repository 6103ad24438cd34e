-- layers: star
g AS (
  SELECT CAST(date_dow AS INTEGER) AS date_dow, count(*) AS n, count(*) FILTER (WHERE arrest) AS a,
         count(*) FILTER (WHERE domestic) AS d,
         count(DISTINCT {'b': block, 'l': location_description, 'di': district, 'w': ward, 'c': community_area,
                          'la': latitude, 'lo': longitude}) AS u,
         sum(hours_to_update) AS hs, count(hours_to_update) AS hn
  FROM fact WHERE located GROUP BY date_dow
)
SELECT date_dow, CAST(n AS BIGINT) AS total_crimes, CAST(a AS BIGINT) AS total_arrests,
       CAST((2000 * a + n) // (2 * n) AS DOUBLE) / 10 AS arrest_rate_pct, CAST(d AS BIGINT) AS total_domestic, CAST((2000 * d + n) // (2 * n) AS DOUBLE) / 10 AS domestic_rate_pct,
       CAST(u AS BIGINT) AS unique_locations,
       CASE WHEN hn = 0 THEN NULL ELSE CAST((20 * hs + hn) // (2 * hn) AS DOUBLE) / 10 END AS avg_hours_to_update
FROM g ORDER BY date_dow
