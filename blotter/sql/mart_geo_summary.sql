-- layers: star
located AS (
  SELECT *, (latitude BETWEEN 41.880 AND 41.895 AND longitude BETWEEN -87.635 AND -87.618) AS is_downtown,
         2 * 6371.0 * asin(sqrt(pow(sin((radians(latitude) - radians(41.8819)) / 2), 2)
           + cos(radians(41.8819)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(-87.6278)) / 2), 2)))
           AS distance_to_downtown_km
  FROM fact WHERE located
),
g AS (SELECT district, ward, community_area, is_downtown, distance_to_downtown_km, count(*) AS n,
             count(*) FILTER (WHERE arrest) AS a
      FROM located GROUP BY ALL)
SELECT district, ward, community_area, is_downtown, distance_to_downtown_km, CAST(n AS BIGINT) AS total_crimes,
       CAST(a AS BIGINT) AS total_arrests, CAST((2000 * a + n) // (2 * n) AS DOUBLE) / 10 AS arrest_rate_pct
FROM g ORDER BY total_crimes DESC, district, ward, community_area, is_downtown, distance_to_downtown_km
