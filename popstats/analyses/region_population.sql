-- Population per census region and year from county rows.
WITH t AS (
  SELECT YEAR AS year, REGION AS region, sum(POP100) AS total
  FROM (SELECT DISTINCT * FROM area_counts)
  WHERE SUMLEV = '050' AND REGION IS NOT NULL
  GROUP BY YEAR, REGION
)
SELECT year, region, CASE region WHEN '1' THEN 'Northeast' WHEN '2' THEN 'Midwest' WHEN '3' THEN 'South' WHEN '4' THEN 'West' WHEN '9' THEN 'Not in a region (Puerto Rico)' END AS region_name, CAST(total AS BIGINT) AS total_population FROM t
