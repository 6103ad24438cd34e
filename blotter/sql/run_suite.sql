-- layers: star, silver_suite
x AS (SELECT 1)
SELECT 'silver' AS suite, rule_id, rule_type, column_name, unexpected, status, severity,
       NOT bool_or(severity = 'critical' AND status = 'FAIL') OVER () AS suite_passed
FROM s_report ORDER BY rule_id
