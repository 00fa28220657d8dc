-- Land and water square miles of QA, QB and QQ in 2010.
WITH s AS (
  SELECT STUSAB, YEAR, sum(POP100) AS pop, sum(AREALAND) AS land, sum(AREAWATR) AS water
  FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '040' GROUP BY STUSAB, YEAR
), m AS (SELECT *, (CAST(land AS HUGEINT) * 3861 * 2 + 100000000) // 200000000 AS lh, (CAST(water AS HUGEINT) * 3861 * 2 + 100000000) // 200000000 AS wh FROM s)
SELECT STUSAB AS stusab, YEAR AS year, CAST(lh AS DOUBLE) / 100 AS land_sq_miles, CAST(wh AS DOUBLE) / 100 AS water_sq_miles
FROM m WHERE YEAR = 2010 AND STUSAB IN ('QA', 'QB', 'QQ')
