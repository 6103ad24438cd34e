SELECT id, extracted_at, case_number, date, iucr, primary_type,
       CAST(CASE WHEN lower(trim(arrest)) IN ('1', 'true') THEN 1 WHEN lower(trim(arrest)) IN ('0', 'false') THEN 0 END AS INTEGER) AS arrest,
       CAST(CASE WHEN lower(trim(domestic)) IN ('1', 'true') THEN 1 WHEN lower(trim(domestic)) IN ('0', 'false') THEN 0 END AS INTEGER) AS domestic,
       TRY_CAST(trunc(TRY_CAST(trim(district) AS DOUBLE)) AS INTEGER) AS district,
       TRY_CAST(trunc(TRY_CAST(trim(ward) AS DOUBLE)) AS INTEGER) AS ward,
       TRY_CAST(trunc(TRY_CAST(trim(community_area) AS DOUBLE)) AS INTEGER) AS community_area,
       TRY_CAST(trim(latitude) AS DOUBLE) AS latitude, TRY_CAST(trim(longitude) AS DOUBLE) AS longitude, updated_on
FROM incident_change
