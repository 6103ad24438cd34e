-- layers: star
settings AS (
  SELECT DISTINCT district, NULL AS community_area FROM silver WHERE district IS NOT NULL
  UNION SELECT NULL, community_area FROM silver WHERE community_area IS NOT NULL
  UNION SELECT district, community_area FROM silver WHERE district IS NOT NULL AND community_area IS NOT NULL
),
agg AS (
  SELECT s.district, s.community_area, count(f.id) AS total, count(f.id) FILTER (WHERE f.is_arrested) AS arrests,
         count(f.id) FILTER (WHERE f.is_domestic) AS dom,
         count(f.id) FILTER (WHERE f.date >= DATE '2024-12-31' AND f.date < DATE '2025-01-30') AS prev_total
  FROM settings s LEFT JOIN fact f
    ON f.located AND (s.district IS NULL OR f.district = s.district)
   AND (s.community_area IS NULL OR f.community_area = s.community_area)
  GROUP BY ALL
)
SELECT CAST(district AS INTEGER) AS district, CAST(community_area AS INTEGER) AS community_area, CAST(total AS BIGINT) AS total,
       CASE WHEN total = 0 THEN 0.0 ELSE CAST((2000 * arrests + total) // (2 * total) AS DOUBLE) / 10 END AS arrest_rate,
       CASE WHEN total = 0 THEN 0.0 ELSE CAST((2000 * dom + total) // (2 * total) AS DOUBLE) / 10 END AS domestic_pct,
       CAST(prev_total AS BIGINT) AS prev_total,
       CASE WHEN prev_total = 0 THEN 0.0
            ELSE sign(total - prev_total) * CAST((2000 * abs(total - prev_total) + prev_total) // (2 * prev_total) AS DOUBLE) / 10 END AS delta_pct
FROM agg
