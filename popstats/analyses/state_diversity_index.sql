-- Diversity index of each state record per census.
WITH s AS (SELECT STUSAB, YEAR, sum(P0010001) AS P0010001, sum(P0010003) AS P0010003, sum(P0010004) AS P0010004, sum(P0010005) AS P0010005, sum(P0010006) AS P0010006, sum(P0010007) AS P0010007, sum(P0010008) AS P0010008, sum(P0010009) AS P0010009 FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '040' GROUP BY STUSAB, YEAR)
SELECT STUSAB AS stusab, YEAR AS year, 1 - (power(CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010003 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END, 2) + power(CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010004 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END, 2) + power(CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010005 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END, 2) + power(CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010006 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END, 2) + power(CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010007 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END, 2) + power(CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010008 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END, 2) + power(CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010009 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END, 2)) AS diversity_index FROM s
