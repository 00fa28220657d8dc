-- Ten counties with the largest absolute housing unit change, 2010 to 2020.
WITH c AS (
  SELECT STATE, COUNTY, sum(HU100) FILTER (WHERE YEAR = 2010) AS a, sum(HU100) FILTER (WHERE YEAR = 2020) AS b
  FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '050' GROUP BY STATE, COUNTY
)
SELECT CAST(row_number() OVER (ORDER BY abs(b - a) DESC, STATE ASC NULLS FIRST, COUNTY ASC NULLS FIRST) AS INTEGER) AS rank,
       STATE AS state, COUNTY AS county, CAST(a AS BIGINT) AS hu_2010, CAST(b AS BIGINT) AS hu_2020, CAST(b - a AS BIGINT) AS change
FROM c WHERE a IS NOT NULL AND b IS NOT NULL
QUALIFY rank <= 10
