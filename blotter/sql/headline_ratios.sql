-- layers: star
types AS (SELECT count(*) AS c FROM fact WHERE type IS NOT NULL GROUP BY type ORDER BY c DESC, type LIMIT 10),
t AS (SELECT max(c) AS t1, (SELECT c FROM types ORDER BY c DESC LIMIT 1 OFFSET 1) AS t2 FROM types),
places AS (SELECT location_description, count(*) AS c FROM fact WHERE located GROUP BY location_description
           ORDER BY c DESC, location_description LIMIT 15),
p AS (SELECT max(c) AS p1, min(c) AS plast, count(*) AS np FROM places),
o AS (SELECT count(*) AS total, count(*) FILTER (WHERE is_arrested) AS a FROM fact),
r AS (SELECT CASE WHEN total = 0 THEN 0 ELSE (2000 * a + total) // (2 * total) END AS rate10 FROM o)
SELECT CASE WHEN t2 IS NULL THEN NULL ELSE CAST((20 * t1 + t2) // (2 * t2) AS DOUBLE) / 10 END AS type_ratio,
       CASE WHEN rate10 = 0 THEN NULL ELSE CAST((2000 + rate10) // (2 * rate10) AS BIGINT) END AS one_in_n,
       CASE WHEN np < 2 THEN NULL ELSE CAST((2 * p1 + plast) // (2 * plast) AS BIGINT) END AS place_ratio
FROM t, p, r
