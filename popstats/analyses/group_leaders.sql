-- For each race group and census, the leading state by count and by share.
WITH s AS (SELECT STUSAB, YEAR, sum(P0010001) AS P0010001, sum(P0010003) AS P0010003, sum(P0010004) AS P0010004, sum(P0010005) AS P0010005, sum(P0010006) AS P0010006, sum(P0010007) AS P0010007, sum(P0010008) AS P0010008, sum(P0010009) AS P0010009 FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '050' GROUP BY STUSAB, YEAR),
u AS (
  SELECT STUSAB, YEAR, 'white' AS race_group, 'count' AS measure, CAST(P0010003 AS DOUBLE) AS value FROM s
  UNION ALL SELECT STUSAB, YEAR, 'white', 'share', CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010003 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END FROM s
  UNION ALL SELECT STUSAB, YEAR, 'black' AS race_group, 'count' AS measure, CAST(P0010004 AS DOUBLE) AS value FROM s
  UNION ALL SELECT STUSAB, YEAR, 'black', 'share', CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010004 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END FROM s
  UNION ALL SELECT STUSAB, YEAR, 'american_indian' AS race_group, 'count' AS measure, CAST(P0010005 AS DOUBLE) AS value FROM s
  UNION ALL SELECT STUSAB, YEAR, 'american_indian', 'share', CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010005 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END FROM s
  UNION ALL SELECT STUSAB, YEAR, 'asian' AS race_group, 'count' AS measure, CAST(P0010006 AS DOUBLE) AS value FROM s
  UNION ALL SELECT STUSAB, YEAR, 'asian', 'share', CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010006 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END FROM s
  UNION ALL SELECT STUSAB, YEAR, 'pacific_islander' AS race_group, 'count' AS measure, CAST(P0010007 AS DOUBLE) AS value FROM s
  UNION ALL SELECT STUSAB, YEAR, 'pacific_islander', 'share', CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010007 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END FROM s
  UNION ALL SELECT STUSAB, YEAR, 'other_race' AS race_group, 'count' AS measure, CAST(P0010008 AS DOUBLE) AS value FROM s
  UNION ALL SELECT STUSAB, YEAR, 'other_race', 'share', CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010008 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END FROM s
  UNION ALL SELECT STUSAB, YEAR, 'two_or_more' AS race_group, 'count' AS measure, CAST(P0010009 AS DOUBLE) AS value FROM s
  UNION ALL SELECT STUSAB, YEAR, 'two_or_more', 'share', CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010009 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END FROM s
)
SELECT YEAR AS year, race_group, measure, STUSAB AS stusab, value
FROM u WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY YEAR, race_group, measure ORDER BY value DESC, STUSAB ASC) = 1
