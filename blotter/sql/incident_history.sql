-- layers: star, changes
delivered AS (
  SELECT *, CAST(NULL AS TIMESTAMPTZ) AS extracted_at FROM kept
  UNION ALL BY NAME SELECT * FROM c_kept
),
updates AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id, updated_on_ts
      ORDER BY extracted_at DESC NULLS LAST, case_number NULLS FIRST, date NULLS FIRST, occurred_at NULLS FIRST,
               block NULLS FIRST, iucr NULLS FIRST, primary_type NULLS FIRST, description NULLS FIRST,
               location_description NULLS FIRST, arrest, domestic, beat NULLS FIRST, district NULLS FIRST,
               ward NULLS FIRST, community_area NULLS FIRST, fbi_code NULLS FIRST, latitude NULLS FIRST,
               longitude NULLS FIRST, updated_on NULLS FIRST) AS rk
    FROM delivered) WHERE rk = 1
),
starts AS (
  SELECT * FROM (
    SELECT *, row(case_number, occurred_at, iucr, primary_type, arrest, domestic, district, latitude, longitude) AS vals,
           lag(row(case_number, occurred_at, iucr, primary_type, arrest, domestic, district, latitude, longitude))
             OVER (PARTITION BY id ORDER BY updated_on_ts NULLS FIRST) AS before,
           row_number() OVER (PARTITION BY id ORDER BY updated_on_ts NULLS FIRST) AS place
    FROM updates) WHERE place = 1 OR vals IS DISTINCT FROM before
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, updated_on_ts AS valid_from, lead(updated_on_ts) OVER w AS valid_to,
       lead(true) OVER w IS NULL AS is_current, case_number, occurred_at, iucr, primary_type, arrest, domestic, district,
       latitude, longitude
FROM starts WINDOW w AS (PARTITION BY id ORDER BY updated_on_ts NULLS FIRST)
