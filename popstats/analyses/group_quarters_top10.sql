-- Ten counties with the most people in the four group quarters types in 2020.
WITH c AS (
  SELECT STATE, COUNTY, sum(P0050003) + sum(P0050004) + sum(P0050008) + sum(P0050009) AS gq, sum(POP100) AS pop
  FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '050' AND YEAR = 2020 GROUP BY STATE, COUNTY
)
SELECT CAST(row_number() OVER (ORDER BY gq DESC, STATE ASC NULLS FIRST, COUNTY ASC NULLS FIRST) AS INTEGER) AS rank,
       STATE AS state, COUNTY AS county, CAST(gq AS BIGINT) AS group_quarters, CASE WHEN pop = 0 THEN NULL ELSE CAST(gq AS DOUBLE) / CAST(pop AS DOUBLE) END AS share
FROM c WHERE gq IS NOT NULL
QUALIFY rank <= 10
