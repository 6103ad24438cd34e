-- layers: star, silver_suite
strangers AS (
  SELECT count(*) FILTER (WHERE district IS NOT NULL AND district NOT IN (SELECT district FROM allowed_district)) AS n FROM silver
),
judged AS (
  SELECT run, rule_id, rule_type, column_name, severity, status,
         CASE WHEN rule_type = 'in_set' AND column_name = 'district' THEN CASE run WHEN 'before' THEN n ELSE 0 END
              ELSE unexpected END AS unexpected
  FROM s_report, strangers, (VALUES ('before'), ('after')) AS runs(run)
),
graded AS (
  SELECT * REPLACE (CASE WHEN rule_type = 'in_set' AND column_name = 'district' THEN CASE unexpected WHEN 0 THEN 'PASS' ELSE 'FAIL' END
                         ELSE status END AS status)
  FROM judged
)
SELECT run, rule_id, rule_type, column_name, unexpected, status, severity,
       NOT bool_or(severity = 'critical' AND status = 'FAIL') OVER (PARTITION BY run) AS suite_passed
FROM graded
