-- layers: star
rules AS (SELECT * FROM quality_rule WHERE suite = 'gold'),
s AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE iucr IS NULL) AS no_offense,
         count(*) FILTER (WHERE case_number IS NULL) AS no_case,
         count(*) FILTER (WHERE NOT located) AS no_location,
         count(*) - count(DISTINCT {'i': id, 'c': case_number}) AS crime_dupes
  FROM fact
),
ev AS (
  SELECT r.rule_id, r.rule_type, r.column_name, coalesce(r.severity, 'info') AS severity,
         CAST(CASE WHEN r.rule_type = 'row_count_between' THEN s.rows
                   WHEN r.rule_type = 'unique' AND r.column_name = 'crime_id' THEN s.crime_dupes
                   WHEN r.rule_type = 'not_null' AND r.column_name = 'offense_id' THEN s.no_offense
                   WHEN r.rule_type = 'not_null' AND r.column_name = 'case_id' THEN s.no_case
                   WHEN r.rule_type = 'not_null' AND r.column_name = 'location_id' THEN s.no_location
                   WHEN r.rule_type = 'not_null' THEN 0 END AS BIGINT) AS unexpected,
         r.params
  FROM rules r CROSS JOIN s
),
st AS (
  SELECT *, CASE WHEN rule_type = 'row_count_between' THEN
                   CASE WHEN unexpected >= coalesce(CAST(json_extract(params, '$.min_value') AS DOUBLE), -1e308)
                         AND unexpected <= coalesce(CAST(json_extract(params, '$.max_value') AS DOUBLE), 1e308)
                        THEN 'PASS' ELSE 'FAIL' END
                 WHEN unexpected IS NULL THEN 'SKIPPED'
                 WHEN unexpected = 0 THEN 'PASS' ELSE 'FAIL' END AS status
  FROM ev
)
SELECT CAST(rule_id AS INTEGER) AS rule_id, rule_type, column_name, unexpected, status, severity,
       NOT bool_or(severity = 'critical' AND status = 'FAIL') OVER () AS suite_passed
FROM st ORDER BY rule_id
