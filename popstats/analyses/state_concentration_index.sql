-- Herfindahl index of county populations per state and census.
WITH c AS (
  SELECT STATE, COUNTY, YEAR, sum(POP100) AS pop FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '050' GROUP BY STATE, COUNTY, YEAR
), t AS (SELECT *, sum(pop) OVER (PARTITION BY STATE, YEAR) AS total FROM c WHERE pop IS NOT NULL)
SELECT STATE AS state, YEAR AS year, count(*) AS counties,
       CASE WHEN max(total) = 0 THEN NULL ELSE sum(power(CAST(pop AS DOUBLE) / CAST(total AS DOUBLE), 2)) END AS hhi
FROM t GROUP BY STATE, YEAR
