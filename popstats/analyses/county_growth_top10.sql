-- Ten fastest growing and ten fastest shrinking counties, 2010 to 2020.
WITH c AS (
  SELECT STATE, COUNTY, sum(POP100) FILTER (WHERE YEAR = 2010) AS p10, sum(POP100) FILTER (WHERE YEAR = 2020) AS p20
  FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '050' GROUP BY STATE, COUNTY
), b AS (SELECT *, CASE WHEN p10 = 0 THEN NULL ELSE CAST(p20 - p10 AS DOUBLE) / CAST(p10 AS DOUBLE) * 100 END AS g FROM c WHERE p10 > 0 AND p20 IS NOT NULL)
SELECT 'growth' AS direction, CAST(row_number() OVER (ORDER BY g DESC, STATE ASC NULLS FIRST, COUNTY ASC NULLS FIRST) AS INTEGER) AS rank,
       STATE AS state, COUNTY AS county, CAST(p10 AS BIGINT) AS pop_2010, CAST(p20 AS BIGINT) AS pop_2020, g AS growth_pct
FROM b QUALIFY rank <= 10
UNION ALL
SELECT 'decline', CAST(row_number() OVER (ORDER BY g ASC, STATE ASC NULLS FIRST, COUNTY ASC NULLS FIRST) AS INTEGER) AS rank,
       STATE, COUNTY, CAST(p10 AS BIGINT), CAST(p20 AS BIGINT), g
FROM b QUALIFY rank <= 10
