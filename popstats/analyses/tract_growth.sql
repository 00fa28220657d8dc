-- Tract population change 2010 to 2020 for tracts present in both.
WITH t AS (
  SELECT STATE, COUNTY, TRACT, sum(POP100) FILTER (WHERE YEAR = 2010) AS p10, sum(POP100) FILTER (WHERE YEAR = 2020) AS p20
  FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '140' GROUP BY STATE, COUNTY, TRACT
)
SELECT STATE AS state, COUNTY AS county, TRACT AS tract, CAST(p10 AS BIGINT) AS pop_2010, CAST(p20 AS BIGINT) AS pop_2020,
       CAST(p20 - p10 AS BIGINT) AS change, CASE WHEN p10 = 0 THEN NULL ELSE CAST(p20 - p10 AS DOUBLE) / CAST(p10 AS DOUBLE) * 100 END AS growth_pct
FROM t WHERE p10 IS NOT NULL AND p20 IS NOT NULL
