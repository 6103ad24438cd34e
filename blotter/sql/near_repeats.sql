-- layers: star
numbered AS (SELECT row_number() OVER () AS n, id, primary_type, occurred_at, latitude, longitude FROM silver),
repeated AS (
  SELECT DISTINCT a.n
  FROM numbered a JOIN numbered b
    ON a.primary_type = b.primary_type AND a.id <> b.id
   AND b.occurred_at < a.occurred_at AND b.occurred_at >= a.occurred_at - INTERVAL 14 DAY
   AND abs(a.latitude - b.latitude) < 0.01
  WHERE 2 * 6371.0 * asin(sqrt(
          pow(sin(radians(a.latitude - b.latitude) / 2), 2)
          + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2))) <= 0.2
)
SELECT primary_type, count(*) AS incidents, count(r.n) AS repeats,
       CAST(round(100 * CAST(count(r.n) AS DECIMAL(38, 6)) / count(*), 1) AS DOUBLE) AS repeat_pct
FROM numbered LEFT JOIN repeated r USING (n) GROUP BY primary_type
