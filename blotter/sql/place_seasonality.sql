-- layers: insight
p AS (SELECT location_description, count(*) AS c FROM ins WHERE location_description IS NOT NULL
      GROUP BY location_description ORDER BY c DESC, location_description LIMIT 5),
cells AS (SELECT CAST(month(occurred_at) AS INTEGER) AS month, location_description, count(*) AS count
          FROM ins WHERE location_description IN (SELECT location_description FROM p) GROUP BY 1, 2),
s AS (SELECT avg(count) FILTER (WHERE month IN (6, 7, 8)) AS su, avg(count) FILTER (WHERE month IN (12, 1, 2)) AS wi FROM cells)
SELECT month, location_description, CAST(count AS BIGINT) AS count,
       CASE WHEN wi IS NULL OR wi = 0 THEN 0.0 ELSE su / wi END AS summer_winter_ratio
FROM cells, s ORDER BY month, location_description
