-- State population ranks per census and the change since the previous census.
WITH t AS (
  SELECT STATE, YEAR, sum(POP100) AS population FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '050' GROUP BY STATE, YEAR
), r AS (
  SELECT *, row_number() OVER (PARTITION BY YEAR ORDER BY population DESC, STATE ASC NULLS FIRST) AS pop_rank
  FROM t WHERE population IS NOT NULL
)
SELECT STATE AS state, YEAR AS year, CAST(population AS BIGINT) AS population, CAST(pop_rank AS INTEGER) AS pop_rank,
       CAST(lag(pop_rank) OVER (PARTITION BY STATE ORDER BY YEAR) - pop_rank AS INTEGER) AS rank_change
FROM r
