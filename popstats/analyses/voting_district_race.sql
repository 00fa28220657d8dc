-- Adult Hispanic and non-Hispanic single-race shares of voting district population.
WITH d AS (
  SELECT STATE, COUNTY, VTD, YEAR, sum(POP100) AS pop, sum(P0040002) AS h, sum(P0040005) AS P0040005, sum(P0040006) AS P0040006, sum(P0040007) AS P0040007, sum(P0040008) AS P0040008, sum(P0040009) AS P0040009, sum(P0040010) AS P0040010
  FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '700' GROUP BY STATE, COUNTY, VTD, YEAR
)
SELECT STATE AS state, COUNTY AS county, VTD AS vtd, YEAR AS year, CAST(pop AS BIGINT) AS pop100,
       CASE WHEN pop = 0 THEN NULL ELSE CAST(h AS DOUBLE) / CAST(pop AS DOUBLE) END AS hispanic_adult_share, CASE WHEN pop = 0 THEN NULL ELSE CAST(P0040005 AS DOUBLE) / CAST(pop AS DOUBLE) END AS nh_white_adult_share, CASE WHEN pop = 0 THEN NULL ELSE CAST(P0040006 AS DOUBLE) / CAST(pop AS DOUBLE) END AS nh_black_adult_share, CASE WHEN pop = 0 THEN NULL ELSE CAST(P0040007 AS DOUBLE) / CAST(pop AS DOUBLE) END AS nh_american_indian_adult_share, CASE WHEN pop = 0 THEN NULL ELSE CAST(P0040008 AS DOUBLE) / CAST(pop AS DOUBLE) END AS nh_asian_adult_share, CASE WHEN pop = 0 THEN NULL ELSE CAST(P0040009 AS DOUBLE) / CAST(pop AS DOUBLE) END AS nh_pacific_islander_adult_share, CASE WHEN pop = 0 THEN NULL ELSE CAST(P0040010 AS DOUBLE) / CAST(pop AS DOUBLE) END AS nh_other_race_adult_share
FROM d
