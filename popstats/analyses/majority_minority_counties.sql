-- Counties where non-Hispanic white people are under half of the population.
WITH c AS (
  SELECT STATE, COUNTY, YEAR, sum(POP100) AS pop, sum(P0020005) AS nhw FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '050' GROUP BY STATE, COUNTY, YEAR
)
SELECT STATE AS state, COUNTY AS county, YEAR AS year, CAST(pop AS BIGINT) AS pop100, CAST(nhw AS BIGINT) AS nh_white,
       CASE WHEN pop = 0 THEN NULL ELSE CAST(nhw AS DOUBLE) / CAST(pop AS DOUBLE) END AS nh_white_share
FROM c WHERE CASE WHEN pop = 0 THEN NULL ELSE CAST(nhw AS DOUBLE) / CAST(pop AS DOUBLE) END < 0.5
