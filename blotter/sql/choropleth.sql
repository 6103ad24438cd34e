-- layers: star
g AS (
  SELECT district, count(*) AS n, CAST(sign(sum(CAST(round(latitude * 1000000000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(latitude * 1000000000) AS HUGEINT))) + 1000 * count(latitude)) // (2000 * count(latitude))) AS DOUBLE) / 1000000 AS lat, CAST(sign(sum(CAST(round(longitude * 1000000000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(longitude * 1000000000) AS HUGEINT))) + 1000 * count(longitude)) // (2000 * count(longitude))) AS DOUBLE) / 1000000 AS lng
  FROM fact WHERE located AND district IS NOT NULL GROUP BY district
)
SELECT CAST(district AS VARCHAR) AS key, CAST(district AS VARCHAR) AS label, CAST(n AS DOUBLE) AS value,
       coalesce(lat, 0.0) AS lat, coalesce(lng, 0.0) AS lng
FROM g ORDER BY value DESC, key
