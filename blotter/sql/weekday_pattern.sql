-- layers: insight
g AS (SELECT CAST(isodow(date) - 1 AS INTEGER) AS weekday, count(*) AS count, count(*) FILTER (WHERE arrest) AS a
      FROM ins GROUP BY 1),
s AS (SELECT sum(a) FILTER (WHERE weekday >= 5) AS wea, sum(count) FILTER (WHERE weekday >= 5) AS wen,
             sum(a) FILTER (WHERE weekday < 5) AS wda, sum(count) FILTER (WHERE weekday < 5) AS wdn FROM g)
SELECT weekday, CAST(count AS BIGINT) AS count,
       weekday = (SELECT weekday FROM g ORDER BY count DESC, weekday LIMIT 1) AS is_peak,
       weekday = (SELECT weekday FROM g ORDER BY count, weekday LIMIT 1) AS is_low,
       CASE WHEN wen > 0 THEN 100.0 * wea / wen END AS weekend_arrest_rate,
       CASE WHEN wdn > 0 THEN 100.0 * wda / wdn END AS weekday_arrest_rate
FROM g, s ORDER BY weekday
