WITH recs AS (
  SELECT DISTINCT YEAR, STUSAB, LOGRECNO, STATE || COUNTY || TRACT AS tract, POP100, HU100
  FROM area_counts WHERE SUMLEV = '140'),
counts AS (
  SELECT YEAR, tract, SUM(POP100) AS pop, SUM(HU100) AS housing FROM recs WHERE tract IS NOT NULL GROUP BY ALL),
parts AS (SELECT DISTINCT GEOID_TRACT_10 AS old, GEOID_TRACT_20 AS new, AREALAND_PART AS land FROM tract_relationship),
shares AS (
  SELECT old, new, CASE WHEN SUM(land) OVER t > 0 THEN land / SUM(land) OVER t ELSE 1 / COUNT(*) OVER t END AS share
  FROM parts WINDOW t AS (PARTITION BY old)),
restated AS (
  SELECT new, SUM(pop * share) AS pop_2010, SUM(housing * share) AS housing_2010
  FROM shares JOIN counts ON tract = old AND YEAR = 2010 GROUP BY new)
SELECT tract, pop_2010, pop AS pop_2020, pop - pop_2010 AS pop_change,
  (pop - pop_2010) / nullif(pop_2010, 0) * 100 AS pop_growth_pct,
  housing_2010, housing AS housing_2020, housing - housing_2010 AS housing_change
FROM counts LEFT JOIN restated ON new = tract WHERE YEAR = 2020
