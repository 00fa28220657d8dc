-- States whose rounded land-to-water ratio changed most from 2000 to 2010.
WITH s AS (
  SELECT STUSAB, YEAR, sum(POP100) AS pop, sum(AREALAND) AS land, sum(AREAWATR) AS water
  FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '040' GROUP BY STUSAB, YEAR
), m AS (SELECT *, (CAST(land AS HUGEINT) * 3861 * 2 + 100000000) // 200000000 AS lh, (CAST(water AS HUGEINT) * 3861 * 2 + 100000000) // 200000000 AS wh FROM s), r AS (SELECT STUSAB, YEAR, CASE WHEN water = 0 THEN NULL ELSE (CAST(land AS HUGEINT) * 200 + water) // (2 * CAST(water AS HUGEINT)) END AS rh FROM s WHERE YEAR IN (2000, 2010)),
w AS (SELECT STUSAB, max(rh) FILTER (WHERE YEAR = 2000) AS a, max(rh) FILTER (WHERE YEAR = 2010) AS b FROM r GROUP BY STUSAB)
SELECT CAST(row_number() OVER (ORDER BY abs(b - a) DESC, STUSAB ASC) AS INTEGER) AS rank, STUSAB AS stusab,
       CAST(a AS DOUBLE) / 100 AS ratio_2000, CAST(b AS DOUBLE) / 100 AS ratio_2010, CAST(abs(b - a) AS DOUBLE) / 100 AS change_2000_2010
FROM w WHERE a IS NOT NULL AND b IS NOT NULL
QUALIFY rank <= 10
