-- Ten counties whose diversity index rose most from 2010 to 2020.
WITH c AS (
  SELECT STATE, COUNTY, YEAR, sum(P0010001) AS P0010001, sum(P0010003) AS P0010003, sum(P0010004) AS P0010004, sum(P0010005) AS P0010005, sum(P0010006) AS P0010006, sum(P0010007) AS P0010007, sum(P0010008) AS P0010008, sum(P0010009) AS P0010009
  FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '050' AND YEAR IN (2010, 2020) GROUP BY STATE, COUNTY, YEAR
), d AS (SELECT STATE, COUNTY, YEAR, 1 - (power(CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010003 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END, 2) + power(CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010004 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END, 2) + power(CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010005 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END, 2) + power(CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010006 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END, 2) + power(CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010007 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END, 2) + power(CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010008 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END, 2) + power(CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010009 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END, 2)) AS di FROM c),
w AS (
  SELECT STATE, COUNTY, max(di) FILTER (WHERE YEAR = 2010) AS d10, max(di) FILTER (WHERE YEAR = 2020) AS d20
  FROM d GROUP BY STATE, COUNTY
)
SELECT CAST(row_number() OVER (ORDER BY d20 - d10 DESC, STATE ASC NULLS FIRST, COUNTY ASC NULLS FIRST) AS INTEGER) AS rank,
       STATE AS state, COUNTY AS county, d10 AS diversity_2010, d20 AS diversity_2020, d20 - d10 AS change
FROM w WHERE d10 IS NOT NULL AND d20 IS NOT NULL
QUALIFY rank <= 10
