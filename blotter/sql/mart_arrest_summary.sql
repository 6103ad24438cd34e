-- layers: star
g AS (SELECT district, ward, count(*) AS n, count(*) FILTER (WHERE arrest) AS a, count(*) FILTER (WHERE domestic) AS d
      FROM fact WHERE located GROUP BY district, ward)
SELECT district, ward, CAST(n AS BIGINT) AS total_crimes, CAST(a AS BIGINT) AS total_arrests,
       CAST((2000 * a + n) // (2 * n) AS DOUBLE) / 10 AS arrest_rate_pct, CAST((2000 * d + n) // (2 * n) AS DOUBLE) / 10 AS domestic_rate_pct
FROM g ORDER BY total_crimes DESC, district, ward
