-- Final county-based totals per state and census.
SELECT STUSAB AS stusab, YEAR AS year, CAST(sum(POP100) AS BIGINT) AS population, count(*) AS county_records
FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '050' GROUP BY STUSAB, YEAR
