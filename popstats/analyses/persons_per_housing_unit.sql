-- Persons per housing unit per state and nation.
WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '050'),
g AS (
  SELECT STUSAB AS geo, YEAR, sum(POP100) AS pop, sum(HU100) AS hu FROM c GROUP BY STUSAB, YEAR
  UNION ALL
  SELECT 'US', YEAR, sum(POP100) AS pop, sum(HU100) AS hu FROM c GROUP BY YEAR
)
SELECT geo, YEAR AS year, CAST(pop AS BIGINT) AS population, CAST(hu AS BIGINT) AS housing_units, CASE WHEN hu = 0 THEN NULL ELSE CAST(pop AS DOUBLE) / CAST(hu AS DOUBLE) END AS persons_per_unit
FROM g
