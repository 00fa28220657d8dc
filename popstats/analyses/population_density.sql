-- Population per square mile of land per state and census.
WITH s AS (SELECT STUSAB, YEAR, sum(POP100) AS pop, sum(AREALAND) AS land FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '050' GROUP BY STUSAB, YEAR)
SELECT STUSAB AS stusab, YEAR AS year, CAST(pop AS BIGINT) AS population, CAST(land AS DOUBLE) * 3.861e-7 AS land_sq_miles,
       CASE WHEN CAST(land AS DOUBLE) * 3.861e-7 = 0 THEN NULL ELSE CAST(pop AS DOUBLE) / CAST(CAST(land AS DOUBLE) * 3.861e-7 AS DOUBLE) END AS density
FROM s
