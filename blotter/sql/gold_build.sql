-- layers: star
counts AS (
  SELECT 'fact_crime' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM fact
  UNION ALL SELECT 'dim_time', CAST((DATE '2025-12-31' - DATE '2019-01-01' + 1) * 24 AS BIGINT)
  UNION ALL SELECT 'dim_offense', CAST(count(DISTINCT iucr) AS BIGINT) FROM silver
  UNION ALL SELECT 'dim_location', CAST(count(*) AS BIGINT) FROM (
    SELECT DISTINCT block, location_description, district, ward, community_area, latitude, longitude FROM silver)
  UNION ALL SELECT 'dim_case', CAST(count(DISTINCT case_number) AS BIGINT) FROM silver
  UNION ALL SELECT 'silver', CAST(count(*) AS BIGINT) FROM silver
)
SELECT table_name, row_count FROM counts
