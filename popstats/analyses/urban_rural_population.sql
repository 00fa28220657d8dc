-- Urban and rural population per state from the urban/rural county parts.
SELECT STUSAB AS stusab, UR AS ur, YEAR AS year, CAST(sum(POP100) AS BIGINT) AS population
FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '085' AND UR IS NOT NULL GROUP BY STUSAB, UR, YEAR
