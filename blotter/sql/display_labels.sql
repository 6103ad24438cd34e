-- layers: star
labels AS (
  SELECT upper(replace(type_key, '_', ' ')) AS k, min(label) AS label
  FROM type_label WHERE type_key IS NOT NULL GROUP BY 1
),
types AS (SELECT DISTINCT primary_type AS value FROM offense WHERE primary_type IS NOT NULL),
places AS (SELECT DISTINCT location_description AS value FROM silver WHERE location_description IS NOT NULL),
titled AS (
  SELECT value, lower(replace(value, '_', ' ')) AS s FROM (SELECT value FROM types UNION SELECT value FROM places)
),
cased AS (
  SELECT value,
         array_to_string(list_transform(range(1, length(s) + 1), lambda i:
           CASE WHEN regexp_full_match(substr(s, i, 1), '[a-z]')
                 AND (i = 1 OR NOT regexp_full_match(substr(s, i - 1, 1), '[A-Za-z]'))
                THEN upper(substr(s, i, 1)) ELSE substr(s, i, 1) END), '') AS title
  FROM titled
)
SELECT 'type' AS kind, t.value, coalesce(l.label, c.title) AS label
FROM types t JOIN cased c ON c.value = t.value LEFT JOIN labels l ON l.k = upper(replace(t.value, '_', ' '))
UNION ALL
SELECT 'place', p.value, c.title FROM places p JOIN cased c ON c.value = p.value
ORDER BY kind, value
