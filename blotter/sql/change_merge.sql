-- layers: star, changes
cands AS (
  SELECT id, case_number, date, occurred_at, block, iucr, primary_type, description, location_description, arrest, domestic, beat, district, ward, community_area, fbi_code, latitude, longitude, updated_on, updated_on_ts, is_arrested, is_domestic, is_domestic_arrest, is_unassigned_district, is_unassigned_community, is_unassigned_ward, date_year, date_month, date_dow, hours_to_update, year, month, CAST(NULL AS TIMESTAMPTZ) AS extracted_at, true AS from_table
  FROM silver
  UNION ALL
  SELECT id, case_number, date, occurred_at, block, iucr, primary_type, description, location_description, arrest, domestic, beat, district, ward, community_area, fbi_code, latitude, longitude, updated_on, updated_on_ts, is_arrested, is_domestic, is_domestic_arrest, is_unassigned_district, is_unassigned_community, is_unassigned_ward, date_year, date_month, date_dow, hours_to_update, year, month, extracted_at, false AS from_table FROM versions
),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_on_ts DESC NULLS LAST,
                                 extracted_at DESC NULLS LAST, from_table, case_number NULLS FIRST, date NULLS FIRST, occurred_at NULLS FIRST, block NULLS FIRST, iucr NULLS FIRST, primary_type NULLS FIRST, description NULLS FIRST, location_description NULLS FIRST, arrest, domestic, beat NULLS FIRST, district NULLS FIRST, ward NULLS FIRST, community_area NULLS FIRST, fbi_code NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, updated_on NULLS FIRST, updated_on_ts NULLS FIRST, is_arrested, is_domestic, is_domestic_arrest, is_unassigned_district, is_unassigned_community, is_unassigned_ward, date_year, date_month, date_dow, hours_to_update NULLS FIRST) AS rk
    FROM cands) WHERE rk = 1
),
merged AS (
  SELECT id, case_number, date, occurred_at, block, iucr, primary_type, description, location_description, arrest, domestic, beat, district, ward, community_area, fbi_code, latitude, longitude, updated_on, updated_on_ts, is_arrested, is_domestic, is_domestic_arrest, is_unassigned_district, is_unassigned_community, is_unassigned_ward, date_year, date_month, date_dow, hours_to_update, year, month FROM winners
)
SELECT id, case_number, date, occurred_at, primary_type, iucr, arrest, domestic, district, latitude, longitude,
       updated_on_ts, hours_to_update
FROM merged
