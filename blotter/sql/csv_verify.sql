SELECT CAST(count(*) AS BIGINT) AS records, count(*) >= 1000 AS accepted FROM incident_raw
