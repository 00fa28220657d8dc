-- Counties of the data without a county lookup entry.
WITH c AS (
  SELECT STATE, COUNTY, min(YEAR) AS first_year, max(YEAR) AS last_year FROM area_counts WHERE SUMLEV = '050' GROUP BY STATE, COUNTY
)
SELECT STATE AS state, COUNTY AS county, first_year, last_year FROM c
WHERE NOT EXISTS (
  SELECT 1 FROM county_names n
  WHERE TRY_CAST(trim(n.fips_state) AS INTEGER) = TRY_CAST(trim(c.STATE) AS INTEGER)
    AND TRY_CAST(trim(n.fips_county) AS INTEGER) = TRY_CAST(trim(c.COUNTY) AS INTEGER)
)
