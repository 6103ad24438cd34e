-- layers: star
agg AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE is_arrested) AS arrests,
         count(*) FILTER (WHERE is_domestic) AS dom,
         count(*) FILTER (WHERE date >= DATE '2024-12-31' AND date < DATE '2025-01-30') AS prev_total
  FROM fact
)
SELECT CAST(total AS BIGINT) AS total,
       CASE WHEN total = 0 THEN 0.0 ELSE CAST((2000 * arrests + total) // (2 * total) AS DOUBLE) / 10 END AS arrest_rate,
       CASE WHEN total = 0 THEN 0.0 ELSE CAST((2000 * dom + total) // (2 * total) AS DOUBLE) / 10 END AS domestic_pct,
       CAST(prev_total AS BIGINT) AS prev_total,
       CASE WHEN prev_total = 0 THEN 0.0
            ELSE sign(total - prev_total) * CAST((2000 * abs(total - prev_total) + prev_total) // (2 * prev_total) AS DOUBLE) / 10 END AS delta_pct
FROM agg
