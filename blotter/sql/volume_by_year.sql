-- layers: insight
g AS (SELECT year, count(*) AS count FROM ins GROUP BY year)
SELECT year, CAST(count AS BIGINT) AS count,
       year = (SELECT year FROM g ORDER BY count DESC, year LIMIT 1) AS is_peak,
       year = (SELECT year FROM g ORDER BY count, year LIMIT 1) AS is_low
FROM g ORDER BY year
