-- Race groups among adults and minors per state record and census.
WITH s AS (SELECT STUSAB, YEAR, sum(P0010001) AS P0010001, sum(P0030001) AS P0030001, sum(P0010003) AS P0010003, sum(P0010004) AS P0010004, sum(P0010005) AS P0010005, sum(P0010006) AS P0010006, sum(P0010007) AS P0010007, sum(P0010008) AS P0010008, sum(P0010009) AS P0010009, sum(P0030003) AS P0030003, sum(P0030004) AS P0030004, sum(P0030005) AS P0030005, sum(P0030006) AS P0030006, sum(P0030007) AS P0030007, sum(P0030008) AS P0030008, sum(P0030010) AS P0030010, sum(P0030026) AS P0030026, sum(P0030047) AS P0030047, sum(P0030063) AS P0030063, sum(P0030070) AS P0030070 FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '040' GROUP BY STUSAB, YEAR),
u AS (
  SELECT STUSAB, YEAR, 'adult' AS age_group, 'white' AS race_group, P0030003 AS population, P0030001 AS total FROM s
  UNION ALL SELECT STUSAB, YEAR, 'minor', 'white', P0010003 - P0030003, P0010001 - P0030001 FROM s
  UNION ALL SELECT STUSAB, YEAR, 'adult' AS age_group, 'black' AS race_group, P0030004 AS population, P0030001 AS total FROM s
  UNION ALL SELECT STUSAB, YEAR, 'minor', 'black', P0010004 - P0030004, P0010001 - P0030001 FROM s
  UNION ALL SELECT STUSAB, YEAR, 'adult' AS age_group, 'american_indian' AS race_group, P0030005 AS population, P0030001 AS total FROM s
  UNION ALL SELECT STUSAB, YEAR, 'minor', 'american_indian', P0010005 - P0030005, P0010001 - P0030001 FROM s
  UNION ALL SELECT STUSAB, YEAR, 'adult' AS age_group, 'asian' AS race_group, P0030006 AS population, P0030001 AS total FROM s
  UNION ALL SELECT STUSAB, YEAR, 'minor', 'asian', P0010006 - P0030006, P0010001 - P0030001 FROM s
  UNION ALL SELECT STUSAB, YEAR, 'adult' AS age_group, 'pacific_islander' AS race_group, P0030007 AS population, P0030001 AS total FROM s
  UNION ALL SELECT STUSAB, YEAR, 'minor', 'pacific_islander', P0010007 - P0030007, P0010001 - P0030001 FROM s
  UNION ALL SELECT STUSAB, YEAR, 'adult' AS age_group, 'other_race' AS race_group, P0030008 AS population, P0030001 AS total FROM s
  UNION ALL SELECT STUSAB, YEAR, 'minor', 'other_race', P0010008 - P0030008, P0010001 - P0030001 FROM s
  UNION ALL SELECT STUSAB, YEAR, 'adult' AS age_group, 'two_or_more' AS race_group, (P0030010 + P0030026 + P0030047 + P0030063 + P0030070) AS population, P0030001 AS total FROM s
  UNION ALL SELECT STUSAB, YEAR, 'minor', 'two_or_more', P0010009 - (P0030010 + P0030026 + P0030047 + P0030063 + P0030070), P0010001 - P0030001 FROM s
)
SELECT STUSAB AS stusab, YEAR AS year, age_group, race_group, CAST(population AS BIGINT) AS population,
       CASE WHEN total = 0 THEN NULL ELSE CAST(population AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM u
