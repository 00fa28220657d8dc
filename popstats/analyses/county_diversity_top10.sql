-- Ten most diverse county records per census with names.
WITH d AS (
  SELECT YEAR, STUSAB, STATE, COUNTY, 1 - (power(CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010003 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END, 2) + power(CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010004 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END, 2) + power(CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010005 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END, 2) + power(CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010006 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END, 2) + power(CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010007 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END, 2) + power(CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010008 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END, 2) + power(CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010009 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END, 2)) AS di FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '050'
), r AS (
  SELECT *, row_number() OVER (PARTITION BY YEAR ORDER BY di DESC, STATE ASC NULLS FIRST, COUNTY ASC NULLS FIRST) AS rk
  FROM d WHERE di IS NOT NULL
), names AS (
  SELECT DISTINCT TRY_CAST(trim(fips_state) AS INTEGER) AS si, TRY_CAST(trim(fips_county) AS INTEGER) AS ci, state_name, county_name
  FROM county_names
)
SELECT YEAR AS year, CAST(rk AS INTEGER) AS rank, STUSAB AS stusab, STATE AS state, COUNTY AS county,
       names.state_name, names.county_name, di AS diversity_index
FROM r LEFT JOIN names ON names.si = TRY_CAST(trim(r.STATE) AS INTEGER) AND names.ci = TRY_CAST(trim(r.COUNTY) AS INTEGER)
WHERE rk <= 10
