-- Regional growth as display text; the percentage is rounded half up in exact integer hundredths.
WITH t AS (
  SELECT YEAR AS year, REGION AS region, sum(POP100) AS total
  FROM (SELECT DISTINCT * FROM area_counts)
  WHERE SUMLEV = '050' AND REGION IS NOT NULL
  GROUP BY YEAR, REGION
), w AS (SELECT *, lag(total) OVER (PARTITION BY region ORDER BY year) AS prior FROM t),
h AS (SELECT *, CASE WHEN prior = 0 THEN NULL ELSE sign(total - prior) * ((abs(total - prior) * 20000 + prior) // (2 * prior)) END AS hundredths FROM w)
SELECT year, region, CASE region WHEN '1' THEN 'Northeast' WHEN '2' THEN 'Midwest' WHEN '3' THEN 'South' WHEN '4' THEN 'West' WHEN '9' THEN 'Not in a region (Puerto Rico)' END AS region_name,
       coalesce(format('{:,}', prior), 'na') AS prior_population,
       coalesce(format('{:,}', total), 'na') AS total_population,
       coalesce(CASE WHEN hundredths < 0 THEN '-' ELSE '' END || format('{:,}', abs(hundredths) // 100) || '.'
                || lpad(CAST(abs(hundredths) % 100 AS VARCHAR), 2, '0') || '%', 'na') AS percentage_growth
FROM h
