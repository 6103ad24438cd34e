-- layers: insight
g AS (SELECT year, district, count(*) AS c FROM ins WHERE district IS NOT NULL GROUP BY year, district),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY c DESC, district) AS rk FROM g),
l AS (SELECT year, list(district ORDER BY rk) AS top_districts FROM r WHERE rk <= 3 GROUP BY year)
SELECT year, top_districts,
       bool_and(top_districts = (SELECT top_districts FROM l ORDER BY year LIMIT 1)) OVER () AS is_stable
FROM l ORDER BY year
