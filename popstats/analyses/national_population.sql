-- Total county population per census year, the territory included.
SELECT YEAR AS year, CAST(sum(POP100) AS BIGINT) AS total_population
FROM (SELECT DISTINCT * FROM area_counts)
WHERE SUMLEV = '050'
GROUP BY YEAR
