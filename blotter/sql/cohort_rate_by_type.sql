-- layers: insight
g AS (SELECT primary_type, count(*) FILTER (WHERE domestic) AS dc, count(*) FILTER (WHERE domestic AND arrest) AS ad,
             count(*) FILTER (WHERE NOT domestic) AS oc, count(*) FILTER (WHERE NOT domestic AND arrest) AS ao
      FROM ins GROUP BY primary_type),
top AS (SELECT * FROM g WHERE dc > 0 ORDER BY dc DESC, primary_type LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY dc DESC, primary_type) AS INTEGER) AS rank, primary_type,
       CAST(dc AS BIGINT) AS domestic_count, 100.0 * ad / dc AS domestic_arrest_rate,
       CASE WHEN oc = 0 THEN NULL ELSE 100.0 * ao / oc END AS other_arrest_rate
FROM top ORDER BY rank
