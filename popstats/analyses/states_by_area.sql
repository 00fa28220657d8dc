-- States ranked by total area per census; equal totals share a rank.
WITH s AS (
  SELECT STUSAB, YEAR, sum(POP100) AS pop, sum(AREALAND) AS land, sum(AREAWATR) AS water
  FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '040' GROUP BY STUSAB, YEAR
), m AS (SELECT *, (CAST(land AS HUGEINT) * 3861 * 2 + 100000000) // 200000000 AS lh, (CAST(water AS HUGEINT) * 3861 * 2 + 100000000) // 200000000 AS wh FROM s)
SELECT STUSAB AS stusab, YEAR AS year, CAST(coalesce(land + water, land, water) AS BIGINT) AS total_area,
       CAST(rank() OVER (PARTITION BY YEAR ORDER BY coalesce(land + water, land, water) DESC NULLS LAST) AS INTEGER) AS area_rank
FROM s
