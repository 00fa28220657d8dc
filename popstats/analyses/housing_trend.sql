-- Per state and decade: county population and change, mean housing ratio and change, state record housing.
WITH r AS (SELECT *, CAST(floor(YEAR / 10) * 10 AS BIGINT) AS decade FROM (SELECT DISTINCT * FROM area_counts) WHERE STATE IS NOT NULL),
c AS (
  SELECT STATE, decade, sum(POP100) AS population, avg(CASE WHEN H0010003 = 0 THEN NULL ELSE CAST(H0010002 AS DOUBLE) / CAST(H0010003 AS DOUBLE) END) AS m
  FROM r WHERE SUMLEV = '050' GROUP BY STATE, decade
), s AS (
  SELECT STATE, decade, sum(POP100) AS pop, sum(HU100) AS hu, sum(H0010002) AS occ, sum(H0010003) AS vac
  FROM r WHERE SUMLEV = '040' GROUP BY STATE, decade
)
SELECT c.STATE AS state, c.decade, CAST(s.pop AS BIGINT) AS pop100, CAST(s.occ + s.vac AS BIGINT) AS total_housing_units,
       CASE WHEN s.occ + s.vac = 0 THEN NULL ELSE CAST(s.occ AS DOUBLE) / CAST(s.occ + s.vac AS DOUBLE) END * 100 AS housing_occupied_pct, CASE WHEN s.occ + s.vac = 0 THEN NULL ELSE CAST(s.vac AS DOUBLE) / CAST(s.occ + s.vac AS DOUBLE) END * 100 AS housing_vacant_pct,
       CAST(s.hu - (s.occ + s.vac) AS BIGINT) AS total_vs_calc_housing_diff,
       CAST(population AS BIGINT) AS population,
       CAST(coalesce(population - lag(population) OVER (PARTITION BY c.STATE ORDER BY c.decade), 0) AS BIGINT) AS population_change,
       round(m, 2) AS avg_housing_ratio,
       coalesce(m - lag(m) OVER (PARTITION BY c.STATE ORDER BY c.decade), 0) AS housing_ratio_change
FROM c LEFT JOIN s ON s.STATE = c.STATE AND s.decade = c.decade
