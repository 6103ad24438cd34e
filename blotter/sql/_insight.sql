-- Insight rows: every raw row with a readable date and a type, text untrimmed.
ins_parsed AS (
  SELECT id, primary_type, location_description,
         coalesce(lower(trim(arrest)) IN ('1', 'true'), false) AS arrest,
         coalesce(lower(trim(domestic)) IN ('1', 'true'), false) AS domestic,
         TRY_CAST(trunc(TRY_CAST(trim(district) AS DOUBLE)) AS INTEGER) AS district,
         CASE WHEN regexp_full_match(date, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AaPp][Mm]')
                THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p')
              WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                THEN try_strptime(date, '%Y-%m-%dT%H:%M:%S') END AS occurred_at
  FROM incident_raw
),
ins AS (
  SELECT *, CAST(occurred_at AS DATE) AS date, CAST(year(occurred_at) AS INTEGER) AS year
  FROM ins_parsed WHERE occurred_at IS NOT NULL AND primary_type IS NOT NULL AND id IS NOT NULL
)
