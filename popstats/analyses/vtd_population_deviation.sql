-- Voting district deviation from the state's mean district population.
WITH d AS (
  SELECT STATE, COUNTY, VTD, YEAR, sum(POP100) AS pop100 FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '700'
  GROUP BY STATE, COUNTY, VTD, YEAR
), m AS (SELECT *, avg(CAST(pop100 AS DOUBLE)) OVER (PARTITION BY STATE, YEAR) AS state_mean FROM d WHERE pop100 IS NOT NULL)
SELECT STATE AS state, COUNTY AS county, VTD AS vtd, YEAR AS year, CAST(pop100 AS BIGINT) AS pop100, state_mean,
       CASE WHEN state_mean = 0 THEN NULL ELSE (pop100 - state_mean) / state_mean * 100 END AS deviation_pct
FROM m
