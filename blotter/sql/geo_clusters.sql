-- layers: star
cells AS (
  SELECT CAST(round(CAST(latitude AS DECIMAL(20, 10)) * 20) * 0.05 AS DOUBLE) AS lat_bucket,
         CAST(round(CAST(longitude AS DECIMAL(20, 10)) * 20) * 0.05 AS DOUBLE) AS lng_bucket,
         count(*) AS count, CAST(sign(sum(CAST(round(latitude * 1000000000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(latitude * 1000000000) AS HUGEINT))) + 1000 * count(latitude)) // (2000 * count(latitude))) AS DOUBLE) / 1000000 AS lat, CAST(sign(sum(CAST(round(longitude * 1000000000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(longitude * 1000000000) AS HUGEINT))) + 1000 * count(longitude)) // (2000 * count(longitude))) AS DOUBLE) / 1000000 AS lng
  FROM fact WHERE located GROUP BY 1, 2
)
SELECT CAST(lat_bucket AS VARCHAR) || ',' || CAST(lng_bucket AS VARCHAR) AS cell, lat_bucket, lng_bucket,
       CAST(count AS BIGINT) AS count, lat, lng
FROM cells ORDER BY count DESC, lat_bucket, lng_bucket
