-- Least-squares line of county population against year, evaluated at 2030.
WITH c AS (
  SELECT STATE, COUNTY, YEAR, sum(POP100) AS pop FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '050' GROUP BY STATE, COUNTY, YEAR
), f AS (
  SELECT STATE, COUNTY, count(*) AS n,
         regr_slope(CAST(pop AS DOUBLE), CAST(YEAR AS DOUBLE)) AS slope,
         avg(CAST(pop AS DOUBLE)) AS my, avg(CAST(YEAR AS DOUBLE)) AS mx
  FROM c WHERE pop IS NOT NULL GROUP BY STATE, COUNTY
)
SELECT STATE AS state, COUNTY AS county, CAST(n AS INTEGER) AS years_used, slope AS slope_per_year,
       CAST(greatest(round(my + slope * (2030 - mx)), 0) AS BIGINT) AS projected_2030
FROM f WHERE n >= 2
