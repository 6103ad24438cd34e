-- layers: star
x AS (SELECT 1)
SELECT id, case_number, date, occurred_at, block, iucr, primary_type, description, location_description,
       arrest, domestic, beat, district, ward, community_area, fbi_code, latitude, longitude, updated_on,
       updated_on_ts, is_arrested, is_domestic, is_domestic_arrest, is_unassigned_district,
       is_unassigned_community, is_unassigned_ward, date_year, date_month, date_dow, hours_to_update, year, month
FROM silver
