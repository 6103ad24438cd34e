-- layers: star
x AS (SELECT 1)
SELECT date, type AS primary_type, arrest, domestic, location_description, district, community_area
FROM fact WHERE located AND type IS NOT NULL
ORDER BY date DESC, primary_type NULLS FIRST, arrest NULLS FIRST, domestic NULLS FIRST,
         location_description NULLS FIRST, district NULLS FIRST, community_area NULLS FIRST
LIMIT 10000
