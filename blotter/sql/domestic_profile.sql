-- layers: insight
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE domestic) AS nd,
             count(*) FILTER (WHERE domestic AND arrest) AS ad, count(*) FILTER (WHERE NOT domestic AND arrest) AS ao
      FROM ins),
d AS (SELECT primary_type, count(*) AS c FROM ins WHERE domestic GROUP BY primary_type ORDER BY c DESC, primary_type LIMIT 1)
SELECT CASE WHEN n = 0 THEN NULL ELSE 100.0 * nd / n END AS domestic_pct,
       CASE WHEN nd = 0 THEN NULL ELSE 100.0 * ad / nd END AS domestic_arrest_rate,
       CASE WHEN n - nd = 0 THEN NULL ELSE 100.0 * ao / (n - nd) END AS other_arrest_rate,
       d.primary_type AS top_domestic_type,
       CASE WHEN nd = 0 THEN NULL ELSE 100.0 * d.c / nd END AS top_domestic_type_pct
FROM t LEFT JOIN d ON true
