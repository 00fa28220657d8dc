-- Ten counties with the highest vacancy rate per census.
WITH c AS (
  SELECT STATE, COUNTY, YEAR, sum(H0010003) AS v, sum(H0010001) AS t FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '050' GROUP BY STATE, COUNTY, YEAR
)
SELECT YEAR AS year,
       CAST(row_number() OVER (PARTITION BY YEAR ORDER BY CAST(v AS DOUBLE) / CAST(t AS DOUBLE) DESC, STATE ASC NULLS FIRST, COUNTY ASC NULLS FIRST) AS INTEGER) AS rank,
       STATE AS state, COUNTY AS county, CAST(v AS BIGINT) AS vacant, CAST(t AS BIGINT) AS total, CAST(v AS DOUBLE) / CAST(t AS DOUBLE) AS vacancy_rate
FROM c WHERE t > 0 AND v IS NOT NULL
QUALIFY rank <= 10
