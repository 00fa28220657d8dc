WITH recs AS (
  SELECT DISTINCT YEAR, STUSAB, LOGRECNO, CBSA, P0020005, P0020006, P0020008, P0020002
  FROM area_counts WHERE SUMLEV = '140' AND CBSA IS NOT NULL),
tracts AS (
  SELECT CBSA AS cbsa, YEAR AS year, 'black' AS minority, P0020006 AS m, P0020005 AS w FROM recs
  UNION ALL SELECT CBSA, YEAR, 'asian', P0020008, P0020005 FROM recs
  UNION ALL SELECT CBSA, YEAR, 'hispanic', P0020002, P0020005 FROM recs),
shared AS (
  SELECT *, SUM(m) OVER area AS minority_population, SUM(w) OVER area AS white_population
  FROM tracts WHERE m IS NOT NULL AND w IS NOT NULL WINDOW area AS (PARTITION BY cbsa, year, minority))
SELECT cbsa, year, minority, minority_population, white_population, COUNT(*) AS tracts,
  SUM(ABS(m / nullif(minority_population, 0) - w / nullif(white_population, 0))) / 2 AS dissimilarity
FROM shared GROUP BY ALL
