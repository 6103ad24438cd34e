-- layers: star
judged AS (
  SELECT *, CASE WHEN occ IS NULL THEN 'bad_date'
                 WHEN CAST(occ AS DATE) NOT BETWEEN DATE '2019-01-01' AND DATE '2025-12-31' THEN 'date_range'
                 WHEN latitude IS NULL OR longitude IS NULL THEN 'no_position'
                 WHEN latitude NOT BETWEEN 41.644 AND 42.023 OR longitude NOT BETWEEN -87.94 AND -87.524 THEN 'outside_area'
            END AS problem
  FROM parsed
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY id, trim(case_number), CAST(occ AS DATE), trim(primary_type), latitude, longitude, problem IS NULL
    ORDER BY upd DESC NULLS LAST, occ NULLS FIRST, trim(block) NULLS FIRST, iucr NULLS FIRST, trim(description) NULLS FIRST,
             trim(location_description) NULLS FIRST, coalesce(arrest = 1, false), coalesce(domestic = 1, false),
             trim(beat) NULLS FIRST, district NULLS FIRST, ward NULLS FIRST, community_area NULLS FIRST,
             trim(fbi_code) NULLS FIRST, updated_on NULLS FIRST, date NULLS FIRST) AS place
  FROM judged
)
SELECT id, trim(case_number) AS case_number, date, trim(primary_type) AS primary_type, latitude, longitude, updated_on,
       coalesce(problem, 'duplicate') AS reason
FROM ranked WHERE problem IS NOT NULL OR place > 1
