-- The silver rule suite evaluated on silver rows: one row per rule.
s_rules AS (SELECT * FROM quality_rule WHERE suite = 'silver'),
s_vals AS (
  SELECT r.rule_id, r.rule_type, r.column_name, r.params,
         CASE r.column_name WHEN 'id' THEN CAST(v.id AS VARCHAR) WHEN 'date' THEN CAST(v.date AS VARCHAR)
              WHEN 'primary_type' THEN v.primary_type WHEN 'case_number' THEN v.case_number
              WHEN 'is_arrested' THEN CAST(v.is_arrested AS VARCHAR) WHEN 'is_domestic' THEN CAST(v.is_domestic AS VARCHAR)
              WHEN 'is_domestic_arrest' THEN CAST(v.is_domestic_arrest AS VARCHAR)
              WHEN 'is_unassigned_district' THEN CAST(v.is_unassigned_district AS VARCHAR)
              WHEN 'is_unassigned_community' THEN CAST(v.is_unassigned_community AS VARCHAR)
              WHEN 'is_unassigned_ward' THEN CAST(v.is_unassigned_ward AS VARCHAR)
              WHEN 'arrest' THEN CAST(v.arrest AS VARCHAR) WHEN 'domestic' THEN CAST(v.domestic AS VARCHAR)
              WHEN 'latitude' THEN CAST(v.latitude AS VARCHAR) WHEN 'longitude' THEN CAST(v.longitude AS VARCHAR)
              WHEN 'district' THEN CAST(v.district AS VARCHAR)
              WHEN 'hours_to_update' THEN CAST(v.hours_to_update AS VARCHAR) END AS val,
         CASE r.column_name WHEN 'latitude' THEN v.latitude WHEN 'longitude' THEN v.longitude
              WHEN 'district' THEN v.district WHEN 'hours_to_update' THEN v.hours_to_update END AS x
  FROM s_rules r CROSS JOIN silver v
),
s_counted AS (
  SELECT rule_id, any_value(rule_type) AS rule_type, any_value(column_name) AS column_name,
         any_value(params) AS params, count(*) AS n,
         count(*) FILTER (WHERE val IS NULL) AS nulls,
         count(*) - count(DISTINCT coalesce(val, '<null>')) AS dupes,
         count(*) FILTER (WHERE val IS NOT NULL
                          AND NOT regexp_matches(val, coalesce(json_extract_string(params, '$.regex'), ''))) AS unmatched,
         count(*) FILTER (WHERE x IS NOT NULL
                          AND NOT (x >= coalesce(CAST(json_extract(params, '$.min_value') AS DOUBLE), -1e308)
                                   AND x <= coalesce(CAST(json_extract(params, '$.max_value') AS DOUBLE), 1e308))) AS outside,
         count(*) FILTER (WHERE x IS NOT NULL AND NOT list_contains(
                          CAST(json_extract(params, '$.value_set') AS DOUBLE[]), CAST(x AS DOUBLE))) AS not_in_set
  FROM s_vals GROUP BY rule_id
),
s_total AS (SELECT count(*) AS rows FROM silver),
s_types AS (SELECT * FROM (VALUES ('date', 'date'), ('arrest', 'boolean'), ('domestic', 'boolean'), ('id', 'bigint'),
                                  ('district', 'int'), ('latitude', 'double'), ('longitude', 'double'),
                                  ('primary_type', 'string'), ('case_number', 'string')) AS t(column_name, type_name)),
s_eval AS (
  SELECT c.rule_id, c.rule_type, c.column_name, coalesce(q.severity, 'info') AS severity,
         CAST(CASE c.rule_type WHEN 'not_null' THEN nulls WHEN 'unique' THEN dupes WHEN 'matches_regex' THEN unmatched
                               WHEN 'between' THEN outside WHEN 'in_set' THEN not_in_set
                               WHEN 'row_count_between' THEN (SELECT rows FROM s_total)
                               WHEN 'of_type' THEN CASE WHEN (SELECT type_name FROM s_types t WHERE t.column_name = c.column_name)
                                                        = json_extract_string(c.params, '$.type') THEN 0 ELSE 1 END
              END AS BIGINT) AS unexpected,
         c.params,
         c.rule_type IN ('not_null', 'unique', 'matches_regex', 'between', 'in_set', 'of_type')
           AND (c.column_name IS NULL OR c.column_name NOT IN (
             'id', 'case_number', 'date', 'occurred_at', 'block', 'iucr', 'primary_type', 'description',
             'location_description', 'arrest', 'domestic', 'beat', 'district', 'ward', 'community_area', 'fbi_code',
             'latitude', 'longitude', 'updated_on', 'updated_on_ts', 'is_arrested', 'is_domestic',
             'is_domestic_arrest', 'is_unassigned_district', 'is_unassigned_community', 'is_unassigned_ward',
             'date_year', 'date_month', 'date_dow', 'hours_to_update', 'year', 'month', '_ingest_ts')) AS absent
  FROM s_counted c JOIN quality_rule q ON q.rule_id = c.rule_id
),
s_report AS (
  SELECT CAST(rule_id AS INTEGER) AS rule_id, rule_type, column_name,
         CASE WHEN absent THEN NULL ELSE unexpected END AS unexpected,
         CASE WHEN absent THEN 'FAIL'
              WHEN rule_type = 'row_count_between' THEN
                CASE WHEN unexpected >= coalesce(CAST(json_extract(params, '$.min_value') AS DOUBLE), -1e308)
                      AND unexpected <= coalesce(CAST(json_extract(params, '$.max_value') AS DOUBLE), 1e308)
                     THEN 'PASS' ELSE 'FAIL' END
              WHEN unexpected IS NULL THEN 'SKIPPED'
              WHEN unexpected = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
         severity
  FROM s_eval
)
