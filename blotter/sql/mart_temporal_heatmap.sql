-- layers: star
cal AS (SELECT CAST(DATE '2019-01-01' + CAST(i // 24 AS INTEGER) AS DATE) AS date, CAST(i % 24 AS INTEGER) AS hour
        FROM range(0, 2557 * 24) AS t(i)),
counts AS (SELECT date, hour, count(*) AS n FROM fact WHERE located GROUP BY date, hour)
SELECT cal.date, CAST(year(cal.date) AS INTEGER) AS year, CAST(month(cal.date) AS INTEGER) AS month,
       CAST(day(cal.date) AS INTEGER) AS day, cal.hour, dayname(cal.date) AS weekday,
       dayofweek(cal.date) IN (0, 6) AS is_weekend, CAST(coalesce(counts.n, 0) AS BIGINT) AS crime_count
FROM cal LEFT JOIN counts ON cal.date = counts.date AND cal.hour = counts.hour
ORDER BY cal.date, cal.hour
