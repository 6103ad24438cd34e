SELECT CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) AS extract_day, count(*) AS records, count(DISTINCT id) AS ids,
       min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at, count(*) AS landed
FROM incident_change GROUP BY 1
