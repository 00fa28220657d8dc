-- Hispanic share of each state's county population and its change in points.
WITH s AS (
  SELECT STUSAB, YEAR, sum(P0020002) AS hispanic, sum(P0010001) AS population FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '050' GROUP BY STUSAB, YEAR
), h AS (SELECT *, CASE WHEN population = 0 THEN NULL ELSE CAST(hispanic AS DOUBLE) / CAST(population AS DOUBLE) END * 100 AS share FROM s)
SELECT STUSAB AS stusab, YEAR AS year, CAST(hispanic AS BIGINT) AS hispanic, CAST(population AS BIGINT) AS population,
       share AS hispanic_share_pct, share - lag(share) OVER (PARTITION BY STUSAB ORDER BY YEAR) AS change_points
FROM h
