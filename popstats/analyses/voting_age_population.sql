-- Voting-age population and minority adult share per voting district.
WITH d AS (
  SELECT STATE, COUNTY, VTD, YEAR, sum(POP100) AS pop, sum(P0030001) AS adults, sum(P0040005) AS nhw
  FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '700' GROUP BY STATE, COUNTY, VTD, YEAR
)
SELECT STATE AS state, COUNTY AS county, VTD AS vtd, YEAR AS year, CAST(pop AS BIGINT) AS pop100, CAST(adults AS BIGINT) AS adults,
       CASE WHEN pop = 0 THEN NULL ELSE CAST(adults AS DOUBLE) / CAST(pop AS DOUBLE) END AS adult_share, CASE WHEN adults = 0 THEN NULL ELSE CAST(adults - nhw AS DOUBLE) / CAST(adults AS DOUBLE) END AS minority_adult_share
FROM d
