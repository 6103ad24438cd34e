-- layers: insight
top AS (SELECT primary_type FROM ins GROUP BY primary_type ORDER BY count(*) DESC, primary_type LIMIT 5),
y AS (SELECT primary_type, year, count(*) AS c FROM ins WHERE primary_type IN (SELECT primary_type FROM top)
      GROUP BY primary_type, year),
s AS (SELECT primary_type, min(year) AS first_year, max(year) AS last_year, arg_min(c, year) AS first_count,
             arg_max(c, year) AS last_count FROM y GROUP BY primary_type)
SELECT primary_type, first_year, last_year, CAST(first_count AS BIGINT) AS first_count,
       CAST(last_count AS BIGINT) AS last_count, 100.0 * (last_count - first_count) / first_count AS change_pct,
       CASE WHEN 100.0 * (last_count - first_count) / first_count > 0 THEN 'increased' ELSE 'decreased' END AS direction
FROM s WHERE first_year < last_year ORDER BY primary_type
