-- State populations from counties in all three censuses, growth per decade, trimmed names.
WITH s AS (
  SELECT STATE,
         sum(POP100) FILTER (WHERE YEAR = 2000) AS p0,
         sum(POP100) FILTER (WHERE YEAR = 2010) AS p1,
         sum(POP100) FILTER (WHERE YEAR = 2020) AS p2,
         count(*) FILTER (WHERE YEAR = 2000) AS n0,
         count(*) FILTER (WHERE YEAR = 2010) AS n1,
         count(*) FILTER (WHERE YEAR = 2020) AS n2
  FROM (SELECT DISTINCT * FROM area_counts)
  WHERE SUMLEV = '050' AND STATE IS DISTINCT FROM '72'
  GROUP BY STATE
)
SELECT s.STATE AS state, trim(sc.state_name) AS state_name,
       CAST(p0 AS BIGINT) AS population_2000, CAST(p1 AS BIGINT) AS population_2010,
       CAST(p2 AS BIGINT) AS population_2020,
       CASE WHEN p0 = 0 THEN NULL ELSE CAST(sign(p1 - p0) * ((abs(p1 - p0) * 20000 + p0) // (2 * p0)) AS DOUBLE) / 100 END AS growth_2000_2010,
       CASE WHEN p1 = 0 THEN NULL ELSE CAST(sign(p2 - p1) * ((abs(p2 - p1) * 20000 + p1) // (2 * p1)) AS DOUBLE) / 100 END AS growth_2010_2020
FROM s LEFT JOIN state_codes sc ON TRY_CAST(trim(sc.state) AS INTEGER) = TRY_CAST(trim(s.STATE) AS INTEGER)
WHERE n0 > 0 AND n1 > 0 AND n2 > 0
