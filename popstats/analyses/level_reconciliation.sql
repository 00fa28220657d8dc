-- State record, largest record and county sum per state and census.
WITH s AS (
  SELECT STUSAB, YEAR, max(POP100) AS mx, sum(POP100) FILTER (WHERE SUMLEV = '040') AS st, sum(POP100) FILTER (WHERE SUMLEV = '050') AS co
  FROM (SELECT DISTINCT * FROM area_counts) WHERE STATE IS NOT NULL GROUP BY STUSAB, YEAR
)
SELECT STUSAB AS stusab, YEAR AS year, CAST(mx AS BIGINT) AS max_pop100, CAST(st AS BIGINT) AS state_row_pop100,
       CAST(co AS BIGINT) AS county_sum, st = co AS matches
FROM s
