-- Two-or-more-races share per state and for the nation.
WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '050'),
g AS (
  SELECT STUSAB AS geo, YEAR, sum(P0010009) AS m, sum(POP100) AS p FROM c GROUP BY STUSAB, YEAR
  UNION ALL
  SELECT 'US', YEAR, sum(P0010009), sum(POP100) FROM c GROUP BY YEAR
)
SELECT geo, YEAR AS year, CAST(m AS BIGINT) AS multiracial, CAST(p AS BIGINT) AS population, CASE WHEN p = 0 THEN NULL ELSE CAST(m AS DOUBLE) / CAST(p AS DOUBLE) END AS share FROM g
