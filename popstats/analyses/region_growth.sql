-- Regional population with the prior census total and unrounded growth.
WITH t AS (
  SELECT YEAR AS year, REGION AS region, sum(POP100) AS total
  FROM (SELECT DISTINCT * FROM area_counts)
  WHERE SUMLEV = '050' AND REGION IS NOT NULL
  GROUP BY YEAR, REGION
), w AS (SELECT *, lag(total) OVER (PARTITION BY region ORDER BY year) AS prior FROM t)
SELECT year, region, CASE region WHEN '1' THEN 'Northeast' WHEN '2' THEN 'Midwest' WHEN '3' THEN 'South' WHEN '4' THEN 'West' WHEN '9' THEN 'Not in a region (Puerto Rico)' END AS region_name, CAST(prior AS BIGINT) AS prior_population,
       CAST(total AS BIGINT) AS total_population, CASE WHEN prior = 0 THEN NULL ELSE CAST(total - prior AS DOUBLE) / CAST(prior AS DOUBLE) * 100 END AS growth_pct
FROM w
