-- layers: star
x AS (SELECT 1)
SELECT type AS primary_type, date AS ts, count(*) AS count, count(*) FILTER (WHERE is_arrested) AS arrests
FROM fact WHERE type IN ('THEFT', 'BATTERY', 'ASSAULT') GROUP BY type, date ORDER BY ts, primary_type
