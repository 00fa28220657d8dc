-- Hispanic population of each race group nationally per census.
WITH s AS (SELECT YEAR, sum(P0020002) AS P0020002, sum(P0010003) AS P0010003, sum(P0010004) AS P0010004, sum(P0010005) AS P0010005, sum(P0010006) AS P0010006, sum(P0010007) AS P0010007, sum(P0010008) AS P0010008, sum(P0010009) AS P0010009, sum(P0020005) AS P0020005, sum(P0020006) AS P0020006, sum(P0020007) AS P0020007, sum(P0020008) AS P0020008, sum(P0020009) AS P0020009, sum(P0020010) AS P0020010, sum(P0020011) AS P0020011 FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '050' GROUP BY YEAR),
u AS (
  SELECT YEAR, 'white' AS race_group, P0010003 AS g, P0010003 - P0020005 AS hisp, P0020002 AS allh FROM s
  UNION ALL SELECT YEAR, 'black' AS race_group, P0010004 AS g, P0010004 - P0020006 AS hisp, P0020002 AS allh FROM s
  UNION ALL SELECT YEAR, 'american_indian' AS race_group, P0010005 AS g, P0010005 - P0020007 AS hisp, P0020002 AS allh FROM s
  UNION ALL SELECT YEAR, 'asian' AS race_group, P0010006 AS g, P0010006 - P0020008 AS hisp, P0020002 AS allh FROM s
  UNION ALL SELECT YEAR, 'pacific_islander' AS race_group, P0010007 AS g, P0010007 - P0020009 AS hisp, P0020002 AS allh FROM s
  UNION ALL SELECT YEAR, 'other_race' AS race_group, P0010008 AS g, P0010008 - P0020010 AS hisp, P0020002 AS allh FROM s
  UNION ALL SELECT YEAR, 'two_or_more' AS race_group, P0010009 AS g, P0010009 - P0020011 AS hisp, P0020002 AS allh FROM s
)
SELECT YEAR AS year, race_group, CAST(g AS BIGINT) AS group_population, CAST(hisp AS BIGINT) AS hispanic_population,
       CASE WHEN g = 0 THEN NULL ELSE CAST(hisp AS DOUBLE) / CAST(g AS DOUBLE) END AS share_of_group, CASE WHEN allh = 0 THEN NULL ELSE CAST(hisp AS DOUBLE) / CAST(allh AS DOUBLE) END AS share_of_hispanic
FROM u
