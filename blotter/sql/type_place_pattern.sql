-- layers: insight
t AS (SELECT count(*) AS n FROM ins WHERE primary_type = 'THEFT'),
g AS (SELECT location_description, count(*) AS count FROM ins
      WHERE primary_type = 'THEFT' AND location_description IS NOT NULL GROUP BY location_description),
top AS (SELECT CAST(row_number() OVER (ORDER BY count DESC, location_description) AS INTEGER) AS rank,
               location_description, count, 100.0 * count / (SELECT n FROM t) AS share_pct
        FROM g ORDER BY count DESC, location_description LIMIT 6)
SELECT rank, location_description, CAST(count AS BIGINT) AS count, share_pct,
       sum(share_pct) FILTER (WHERE rank <= 3) OVER () AS top3_share_pct
FROM top ORDER BY rank
