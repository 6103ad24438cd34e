-- layers: star
x AS (SELECT 1)
SELECT DATE '2019-01-01' AS date_min, DATE '2025-12-31' AS date_max,
       (SELECT list_sort(list(DISTINCT type)) FROM fact WHERE type IS NOT NULL) AS primary_types,
       (SELECT list_sort(list(DISTINCT district)) FROM silver WHERE district IS NOT NULL) AS districts,
       (SELECT list_sort(list(DISTINCT community_area)) FROM silver WHERE community_area IS NOT NULL) AS community_areas
