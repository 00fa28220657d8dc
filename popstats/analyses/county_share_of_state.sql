-- County share of the state's county population and rank within the state.
WITH c AS (
  SELECT STATE, COUNTY, YEAR, sum(POP100) AS pop100 FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '050' GROUP BY STATE, COUNTY, YEAR
), s AS (SELECT *, sum(pop100) OVER (PARTITION BY STATE, YEAR) AS state_population FROM c)
SELECT STATE AS state, COUNTY AS county, YEAR AS year, CAST(pop100 AS BIGINT) AS pop100,
       CAST(state_population AS BIGINT) AS state_population, CASE WHEN state_population = 0 THEN NULL ELSE CAST(pop100 AS DOUBLE) / CAST(state_population AS DOUBLE) END AS share,
       CAST(row_number() OVER (PARTITION BY STATE, YEAR ORDER BY pop100 DESC NULLS LAST, COUNTY ASC NULLS FIRST) AS INTEGER) AS rank_in_state
FROM s
