-- Housing units per state and nation with change from the previous census.
WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '050'),
g AS (
  SELECT STUSAB AS geo, YEAR, sum(HU100) AS hu FROM c GROUP BY STUSAB, YEAR
  UNION ALL
  SELECT 'US', YEAR, sum(HU100) AS hu FROM c GROUP BY YEAR
)
SELECT geo, YEAR AS year, CAST(hu AS BIGINT) AS housing_units,
       CAST(hu - lag(hu) OVER (PARTITION BY geo ORDER BY YEAR) AS BIGINT) AS change
FROM g
