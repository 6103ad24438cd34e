-- layers: insight
d AS (SELECT district, count(*) AS n FROM ins WHERE district IS NOT NULL GROUP BY district ORDER BY n DESC, district LIMIT 5),
g AS (SELECT district, primary_type, count(*) AS count FROM ins WHERE district IN (SELECT district FROM d)
      GROUP BY district, primary_type),
r AS (SELECT *, row_number() OVER (PARTITION BY district ORDER BY count DESC, primary_type) AS type_rank FROM g)
SELECT r.district, CAST(type_rank AS INTEGER) AS type_rank, primary_type, CAST(count AS BIGINT) AS count,
       100.0 * count / d.n AS share_pct
FROM r JOIN d ON r.district = d.district WHERE type_rank <= 3 ORDER BY r.district, type_rank
