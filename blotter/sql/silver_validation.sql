-- layers: star, silver_suite
seen AS (SELECT DISTINCT district AS v FROM silver WHERE district IS NOT NULL),
ok AS (SELECT DISTINCT district AS a FROM allowed_district WHERE district IS NOT NULL),
drift AS (SELECT coalesce(v, a) AS d, CASE WHEN a IS NULL THEN 'new' ELSE 'missing' END AS kind
          FROM seen FULL OUTER JOIN ok ON v = a WHERE v IS NULL OR a IS NULL),
rows AS (
  SELECT rule_id, rule_type, column_name, unexpected, status, severity, CAST(NULL AS VARCHAR) AS detail FROM s_report
  UNION ALL
  SELECT NULL, 'columns', NULL, 0, 'PASS', 'warning', NULL
  UNION ALL
  SELECT NULL, 'drift', 'district', CAST(count(*) AS BIGINT), CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'WARN' END,
         'warning',
         'new=[' || coalesce(array_to_string(list_sort(list(d) FILTER (WHERE kind = 'new')), ', '), '')
         || '] missing=[' || coalesce(array_to_string(list_sort(list(d) FILTER (WHERE kind = 'missing')), ', '), '') || ']'
  FROM drift
)
SELECT CAST(rule_id AS INTEGER) AS rule_id, rule_type, column_name, unexpected, status, severity, detail,
       NOT bool_or(severity = 'critical' AND status = 'FAIL') OVER () AS suite_passed
FROM rows
