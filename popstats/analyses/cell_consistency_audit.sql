-- Failed identities between count cells, one row per record and check.
WITH r AS (SELECT DISTINCT * FROM area_counts), c AS (
  SELECT YEAR, STUSAB, LOGRECNO, SUMLEV, 'race_total' AS chk,
         P0010003 + P0010004 + P0010005 + P0010006 + P0010007 + P0010008 + P0010009 AS expected, P0010001 AS actual FROM r
  UNION ALL SELECT YEAR, STUSAB, LOGRECNO, SUMLEV, 'hispanic_split', P0020002 + P0020003, P0010001 FROM r
  UNION ALL SELECT YEAR, STUSAB, LOGRECNO, SUMLEV, 'housing_split', H0010002 + H0010003, H0010001 FROM r
  UNION ALL SELECT YEAR, STUSAB, LOGRECNO, SUMLEV, 'housing_units', H0010001, HU100 FROM r
  UNION ALL SELECT YEAR, STUSAB, LOGRECNO, SUMLEV, 'adults_within_total', P0010001, P0030001 FROM r
)
SELECT YEAR, STUSAB, LOGRECNO, SUMLEV, chk AS "check", CAST(expected AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual
FROM c
WHERE (chk = 'adults_within_total' AND actual > expected) OR (chk <> 'adults_within_total' AND actual <> expected)
