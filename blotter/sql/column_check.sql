WITH expected AS (
  SELECT unnest(['id', 'case_number', 'date', 'block', 'iucr', 'primary_type', 'description',
                 'location_description', 'arrest', 'domestic', 'beat', 'district', 'ward', 'community_area',
                 'fbi_code', 'latitude', 'longitude', 'updated_on']) AS column_name
),
present AS (SELECT column_name FROM (DESCRIBE incident_raw))
SELECT column_name, 'missing' AS problem FROM expected WHERE column_name NOT IN (SELECT column_name FROM present)
UNION ALL
SELECT column_name, 'unexpected' FROM present WHERE column_name NOT IN (SELECT column_name FROM expected)
