-- layers: star
counted AS (
SELECT 'dim_time' AS dimension, 'time_id' AS key_column,
       CAST(count(*) FILTER (WHERE date NOT BETWEEN DATE '2019-01-01' AND DATE '2025-12-31') AS BIGINT) AS orphans
FROM fact
UNION ALL SELECT 'dim_offense', 'offense_id', CAST(count(*) FILTER (WHERE iucr IS NULL) AS BIGINT) FROM fact
UNION ALL SELECT 'dim_case', 'case_id', CAST(count(*) FILTER (WHERE case_number IS NULL) AS BIGINT) FROM fact
UNION ALL SELECT 'dim_location', 'location_id', CAST(count(*) FILTER (WHERE NOT located) AS BIGINT) FROM fact
)
SELECT dimension, key_column, orphans, CASE WHEN orphans = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM counted
