-- Adult share of each county in 2010 and 2020, its change, and the state's change from all its counties.
WITH r AS (
  SELECT DISTINCT ON (YEAR, STUSAB, LOGRECNO) * FROM area_counts
  WHERE SUMLEV = '050' AND YEAR IN (2010, 2020) AND STATE IS NOT NULL AND COUNTY IS NOT NULL),
c AS (
  SELECT STATE, COUNTY,
         sum(P0010001) FILTER (WHERE YEAR = 2010) AS t10, sum(P0030001) FILTER (WHERE YEAR = 2010) AS a10,
         sum(P0010001) FILTER (WHERE YEAR = 2020) AS t20, sum(P0030001) FILTER (WHERE YEAR = 2020) AS a20
  FROM r GROUP BY STATE, COUNTY),
s AS (
  SELECT STATE, sum(t10) AS t10, sum(a10) AS a10, sum(t20) AS t20, sum(a20) AS a20 FROM c GROUP BY STATE),
cs AS (
  SELECT STATE, COUNTY,
         CASE WHEN t10 = 0 THEN NULL ELSE a10::DOUBLE / t10::DOUBLE END AS sh10,
         CASE WHEN t20 = 0 THEN NULL ELSE a20::DOUBLE / t20::DOUBLE END AS sh20
  FROM c),
ss AS (
  SELECT STATE, (CASE WHEN t20 = 0 THEN NULL ELSE a20::DOUBLE / t20::DOUBLE END)
              - (CASE WHEN t10 = 0 THEN NULL ELSE a10::DOUBLE / t10::DOUBLE END) AS state_change
  FROM s)
SELECT cs.STATE AS state, cs.COUNTY AS county, sh10 AS adult_share_2010, sh20 AS adult_share_2020, sh20 - sh10 AS change,
       ss.state_change, (sh20 - sh10) - ss.state_change AS change_vs_state
FROM cs LEFT JOIN ss ON cs.STATE = ss.STATE
WHERE sh10 IS NOT NULL AND sh20 IS NOT NULL
