-- Shared layers: bronze typing, silver cleaning and dedup, the offense
-- dimension and the fact (one row per id and case), keyed by natural values.
bronze AS (
  SELECT id, case_number, date, block, iucr, primary_type, description, location_description,
         CASE WHEN lower(trim(arrest)) IN ('1', 'true') THEN 1 WHEN lower(trim(arrest)) IN ('0', 'false') THEN 0 END AS arrest,
         CASE WHEN lower(trim(domestic)) IN ('1', 'true') THEN 1 WHEN lower(trim(domestic)) IN ('0', 'false') THEN 0 END AS domestic,
         beat,
         TRY_CAST(trunc(TRY_CAST(trim(district) AS DOUBLE)) AS INTEGER) AS district,
         TRY_CAST(trunc(TRY_CAST(trim(ward) AS DOUBLE)) AS INTEGER) AS ward,
         TRY_CAST(trunc(TRY_CAST(trim(community_area) AS DOUBLE)) AS INTEGER) AS community_area,
         fbi_code,
         TRY_CAST(trim(latitude) AS DOUBLE) AS latitude,
         TRY_CAST(trim(longitude) AS DOUBLE) AS longitude,
         updated_on
  FROM incident_raw
),
parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AaPp][Mm]')
                THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p')
              WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                THEN try_strptime(date, '%Y-%m-%dT%H:%M:%S') END AS occ,
         CASE WHEN regexp_full_match(updated_on, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AaPp][Mm]')
                THEN try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p')
              WHEN regexp_full_match(updated_on, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                THEN try_strptime(updated_on, '%Y-%m-%dT%H:%M:%S') END AS upd
  FROM bronze
),
cleaned AS (
  SELECT id, trim(case_number) AS case_number, CAST(occ AS DATE) AS date, occ AS occurred_at,
         trim(block) AS block, iucr, trim(primary_type) AS primary_type, trim(description) AS description,
         trim(location_description) AS location_description,
         coalesce(arrest = 1, false) AS arrest, coalesce(domestic = 1, false) AS domestic,
         trim(beat) AS beat, district, ward, community_area, trim(fbi_code) AS fbi_code,
         latitude, longitude, updated_on, upd AS updated_on_ts
  FROM parsed
),
kept AS (
  SELECT * FROM cleaned
  WHERE date BETWEEN DATE '2019-01-01' AND DATE '2025-12-31'
    AND latitude BETWEEN 41.644 AND 42.023 AND longitude BETWEEN -87.94 AND -87.524
),
silver AS (
  SELECT *,
         arrest AS is_arrested, domestic AS is_domestic, arrest AND domestic AS is_domestic_arrest,
         district IS NULL AS is_unassigned_district, community_area IS NULL AS is_unassigned_community,
         ward IS NULL AS is_unassigned_ward,
         CAST(year(date) AS INTEGER) AS date_year, CAST(month(date) AS INTEGER) AS date_month,
         CAST(dayofweek(date) + 1 AS INTEGER) AS date_dow,
         CASE WHEN updated_on_ts IS NOT NULL THEN CAST(least(greatest(
           CAST(floor((epoch(updated_on_ts) - epoch(CAST(date AS TIMESTAMP))) / 3600) AS BIGINT), 0), 8760) AS INTEGER)
         END AS hours_to_update,
         CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id, case_number, date, primary_type, latitude, longitude
      ORDER BY updated_on_ts DESC NULLS LAST, occurred_at NULLS FIRST, block NULLS FIRST, iucr NULLS FIRST,
               description NULLS FIRST, location_description NULLS FIRST, arrest, domestic, beat NULLS FIRST,
               district NULLS FIRST, ward NULLS FIRST, community_area NULLS FIRST, fbi_code NULLS FIRST,
               updated_on NULLS FIRST) AS rn
    FROM kept
  ) WHERE rn = 1
),
offense AS (
  SELECT iucr, primary_type, description, fbi_code FROM (
    SELECT iucr, primary_type, description, fbi_code, row_number() OVER (
      PARTITION BY iucr ORDER BY primary_type NULLS LAST, description NULLS LAST, fbi_code NULLS LAST) AS rn
    FROM silver WHERE iucr IS NOT NULL
  ) WHERE rn = 1
),
fact AS (
  SELECT f.*, o.primary_type AS type, CAST(hour(f.occurred_at) AS INTEGER) AS hour,
         CAST(dayofweek(f.date) AS INTEGER) AS dow,
         (f.block IS NOT NULL AND f.location_description IS NOT NULL AND f.district IS NOT NULL
          AND f.ward IS NOT NULL AND f.community_area IS NOT NULL AND f.latitude IS NOT NULL
          AND f.longitude IS NOT NULL) AS located
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id, case_number
      ORDER BY updated_on_ts DESC NULLS LAST, date NULLS FIRST, occurred_at NULLS FIRST, block NULLS FIRST,
               iucr NULLS FIRST, primary_type NULLS FIRST, description NULLS FIRST,
               location_description NULLS FIRST, arrest, domestic, beat NULLS FIRST, district NULLS FIRST,
               ward NULLS FIRST, community_area NULLS FIRST, fbi_code NULLS FIRST, latitude NULLS FIRST,
               longitude NULLS FIRST, updated_on NULLS FIRST) AS rn2
    FROM silver
  ) f LEFT JOIN offense o ON f.iucr = o.iucr
  WHERE rn2 = 1
)
