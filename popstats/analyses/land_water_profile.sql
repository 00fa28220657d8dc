-- State land and water profile per census; rounded half up, water share from the rounded miles.
WITH s AS (
  SELECT STUSAB, YEAR, sum(POP100) AS pop, sum(AREALAND) AS land, sum(AREAWATR) AS water
  FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '040' GROUP BY STUSAB, YEAR
), m AS (SELECT *, (CAST(land AS HUGEINT) * 3861 * 2 + 100000000) // 200000000 AS lh, (CAST(water AS HUGEINT) * 3861 * 2 + 100000000) // 200000000 AS wh FROM s)
SELECT STUSAB AS stusab, YEAR AS year, CAST(pop AS BIGINT) AS total_population, CAST(land AS BIGINT) AS total_land_area,
       CAST(water AS BIGINT) AS total_water_area, CAST(CASE WHEN water = 0 THEN NULL ELSE (CAST(land AS HUGEINT) * 200 + water) // (2 * CAST(water AS HUGEINT)) END AS DOUBLE) / 100 AS land_to_water_ratio,
       CAST(land - water AS BIGINT) AS land_water_difference, CAST(lh AS DOUBLE) / 100 AS land_sq_miles,
       CAST(wh AS DOUBLE) / 100 AS water_sq_miles, CAST(lh + wh AS DOUBLE) / 100 AS total_area_sq_miles,
       CAST(CASE WHEN lh + wh = 0 THEN NULL ELSE (CAST(wh * 100 AS HUGEINT) * 200 + lh + wh) // (2 * CAST(lh + wh AS HUGEINT)) END AS DOUBLE) / 100 AS water_pct
FROM m
