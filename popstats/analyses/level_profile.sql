-- Stored rows, distinct records, population and missing populations per year and level.
WITH per AS (
  SELECT YEAR, STUSAB, LOGRECNO, count(*) AS copies, any_value(SUMLEV) AS SUMLEV, any_value(POP100) AS POP100
  FROM area_counts GROUP BY YEAR, STUSAB, LOGRECNO
)
SELECT YEAR AS year, SUMLEV AS sumlev, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS records,
       CAST(sum(POP100) AS BIGINT) AS population, count(*) FILTER (WHERE POP100 IS NULL) AS null_population
FROM per GROUP BY YEAR, SUMLEV
