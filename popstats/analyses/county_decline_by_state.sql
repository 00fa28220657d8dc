-- Counties compared and counties that declined per state and decade.
WITH c AS (
  SELECT STATE, COUNTY,
         sum(POP100) FILTER (WHERE YEAR = 2000) AS p0,
         sum(POP100) FILTER (WHERE YEAR = 2010) AS p1,
         sum(POP100) FILTER (WHERE YEAR = 2020) AS p2
  FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '050' GROUP BY STATE, COUNTY
), pairs AS (
  SELECT STATE, '2000-2010' AS period, p0 AS a, p1 AS b FROM c
  UNION ALL
  SELECT STATE, '2010-2020', p1, p2 FROM c
)
SELECT STATE AS state, period, count(*) AS counties_compared, count(*) FILTER (WHERE b < a) AS counties_declined
FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL
GROUP BY STATE, period
