-- Population of counties inside a CBSA or CSA against the rest; NULL where MEMI is unpublished.
WITH s AS (
  SELECT YEAR, sum(POP100) FILTER (WHERE CBSA IS NOT NULL OR CSA IS NOT NULL) AS i,
         sum(POP100) FILTER (WHERE CBSA IS NULL AND CSA IS NULL) AS o, count(MEMI) AS published
  FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '050' GROUP BY YEAR
), p AS (SELECT YEAR, CASE WHEN published > 0 THEN i END AS i, CASE WHEN published > 0 THEN o END AS o FROM s)
SELECT YEAR AS year, CAST(i AS BIGINT) AS inside_population, CAST(o AS BIGINT) AS outside_population, CASE WHEN i + o = 0 THEN NULL ELSE CAST(i AS DOUBLE) / CAST(i + o AS DOUBLE) END AS inside_share
FROM p
