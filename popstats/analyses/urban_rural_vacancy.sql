-- Vacancy rate of urban and rural parts per census.
WITH s AS (SELECT UR, YEAR, sum(H0010003) AS v, sum(H0010001) AS t FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '085' AND UR IS NOT NULL GROUP BY UR, YEAR)
SELECT UR AS ur, YEAR AS year, CAST(v AS BIGINT) AS vacant_units, CAST(t AS BIGINT) AS total_units, CASE WHEN t = 0 THEN NULL ELSE CAST(v AS DOUBLE) / CAST(t AS DOUBLE) END AS vacancy_rate FROM s
