-- Per state and census: total, prior, net change (0 in the first year) and percentage change.
WITH t AS (
  SELECT STATE, YEAR, sum(POP100) AS total FROM (SELECT DISTINCT * FROM area_counts)
  WHERE SUMLEV = '050' AND STATE IS NOT NULL GROUP BY STATE, YEAR
), w AS (
  SELECT *, lag(total) OVER (PARTITION BY STATE ORDER BY YEAR) AS prior,
            lag(YEAR) OVER (PARTITION BY STATE ORDER BY YEAR) AS prior_year
  FROM t
), c AS (SELECT *, CASE WHEN prior_year IS NULL THEN 0 ELSE total - prior END AS change FROM w)
SELECT c.STATE AS state, trim(sc.state_name) AS state_name, YEAR AS year, CAST(prior AS BIGINT) AS prior_population,
       CAST(total AS BIGINT) AS total_population, CAST(change AS BIGINT) AS population_change,
       CASE WHEN prior = 0 THEN NULL ELSE CAST(change AS DOUBLE) / CAST(prior AS DOUBLE) END * 100 AS pct_change
FROM c LEFT JOIN state_codes sc ON TRY_CAST(trim(sc.state) AS INTEGER) = TRY_CAST(trim(c.STATE) AS INTEGER)
