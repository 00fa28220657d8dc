-- Correlation of county population with land and water area per census.
WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '050'),
s AS (
  SELECT YEAR,
         covar_samp(CAST(POP100 AS DOUBLE), CAST(AREALAND AS DOUBLE)) AS cl,
         stddev_samp(CAST(POP100 AS DOUBLE)) FILTER (WHERE AREALAND IS NOT NULL) AS sp_l,
         stddev_samp(CAST(AREALAND AS DOUBLE)) FILTER (WHERE POP100 IS NOT NULL) AS sl,
         covar_samp(CAST(POP100 AS DOUBLE), CAST(AREAWATR AS DOUBLE)) AS cw,
         stddev_samp(CAST(POP100 AS DOUBLE)) FILTER (WHERE AREAWATR IS NOT NULL) AS sp_w,
         stddev_samp(CAST(AREAWATR AS DOUBLE)) FILTER (WHERE POP100 IS NOT NULL) AS sw
  FROM c GROUP BY YEAR
)
SELECT YEAR AS year,
       CASE WHEN sp_l * sl = 0 THEN NULL ELSE cl / (sp_l * sl) END AS corr_land,
       CASE WHEN sp_w * sw = 0 THEN NULL ELSE cw / (sp_w * sw) END AS corr_water
FROM s
