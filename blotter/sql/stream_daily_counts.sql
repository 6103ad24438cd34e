-- layers: changes
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_on_ts DESC NULLS LAST,
                                 extracted_at DESC NULLS LAST, case_number NULLS FIRST, date NULLS FIRST, occurred_at NULLS FIRST, block NULLS FIRST, iucr NULLS FIRST, primary_type NULLS FIRST, description NULLS FIRST, location_description NULLS FIRST, arrest, domestic, beat NULLS FIRST, district NULLS FIRST, ward NULLS FIRST, community_area NULLS FIRST, fbi_code NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, updated_on NULLS FIRST, updated_on_ts NULLS FIRST, is_arrested, is_domestic, is_domestic_arrest, is_unassigned_district, is_unassigned_community, is_unassigned_ward, date_year, date_month, date_dow, hours_to_update NULLS FIRST) AS rk
    FROM versions) WHERE rk = 1
)
SELECT date, CAST(count(*) AS BIGINT) AS incidents, CAST(count(*) FILTER (WHERE arrest) AS BIGINT) AS arrests
FROM newest GROUP BY date ORDER BY date
