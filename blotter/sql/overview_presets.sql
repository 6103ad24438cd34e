-- layers: star
presets AS (SELECT CAST(days AS INTEGER) AS days FROM (VALUES (0), (7), (30), (90)) AS t(days)),
scopes AS (SELECT DISTINCT primary_type FROM offense WHERE primary_type IS NOT NULL
           UNION ALL SELECT CAST(NULL AS VARCHAR)),
win AS (
  SELECT days,
         CASE WHEN days = 0 THEN NULL ELSE DATE '2025-12-31' - days END AS lo,
         CASE WHEN days = 0 THEN NULL ELSE DATE '2025-12-31' END AS hi,
         CASE WHEN days = 0 THEN DATE '2024-12-31' ELSE DATE '2025-12-31' - 2 * days END AS plo,
         CASE WHEN days = 0 THEN DATE '2025-01-30' ELSE DATE '2025-12-31' - days END AS phi
  FROM presets
),
agg AS (
  SELECT w.days, s.primary_type,
         count(f.id) FILTER (WHERE (w.lo IS NULL OR f.date >= w.lo) AND (w.hi IS NULL OR f.date <= w.hi)) AS total,
         count(f.id) FILTER (WHERE (w.lo IS NULL OR f.date >= w.lo) AND (w.hi IS NULL OR f.date <= w.hi) AND f.is_arrested) AS a,
         count(f.id) FILTER (WHERE (w.lo IS NULL OR f.date >= w.lo) AND (w.hi IS NULL OR f.date <= w.hi) AND f.is_domestic) AS d,
         count(f.id) FILTER (WHERE f.date >= w.plo AND f.date < w.phi) AS prev_total
  FROM win w CROSS JOIN scopes s
  LEFT JOIN fact f ON s.primary_type IS NULL OR f.type = s.primary_type
  GROUP BY w.days, s.primary_type
)
SELECT days, primary_type, CAST(total AS BIGINT) AS total,
       CASE WHEN total = 0 THEN 0.0 ELSE CAST((2000 * a + total) // (2 * total) AS DOUBLE) / 10 END AS arrest_rate,
       CASE WHEN total = 0 THEN 0.0 ELSE CAST((2000 * d + total) // (2 * total) AS DOUBLE) / 10 END AS domestic_pct,
       CAST(prev_total AS BIGINT) AS prev_total,
       CASE WHEN prev_total = 0 THEN 0.0
            ELSE sign(total - prev_total) * CAST((2000 * abs(total - prev_total) + prev_total) // (2 * prev_total) AS DOUBLE) / 10 END AS delta_pct
FROM agg ORDER BY days, primary_type NULLS FIRST
