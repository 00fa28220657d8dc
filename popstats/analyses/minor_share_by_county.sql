-- Share of people under 18 per county and census.
WITH c AS (
  SELECT STATE, COUNTY, YEAR, sum(P0010001) AS pop, sum(P0030001) AS adults FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '050' GROUP BY STATE, COUNTY, YEAR
)
SELECT STATE AS state, COUNTY AS county, YEAR AS year, CAST(pop AS BIGINT) AS pop100, CAST(adults AS BIGINT) AS adults,
       CAST(pop - adults AS BIGINT) AS minors, CASE WHEN pop = 0 THEN NULL ELSE CAST(pop - adults AS DOUBLE) / CAST(pop AS DOUBLE) END AS minor_share
FROM c
