-- layers: insight
x AS (SELECT 1)
SELECT CAST(count(*) AS BIGINT) AS rows, min(occurred_at) AS first_at, max(occurred_at) AS last_at,
       list_sort(list(DISTINCT year)) AS years, CAST(count(DISTINCT primary_type) AS BIGINT) AS type_count
FROM ins
