-- Lower nearest-rank quantiles of county record populations per census.
WITH v AS (SELECT YEAR, POP100 AS v FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '050' AND POP100 IS NOT NULL),
r AS (SELECT YEAR, v, row_number() OVER (PARTITION BY YEAR ORDER BY v) AS rn, count(*) OVER (PARTITION BY YEAR) AS n FROM v),
q AS (SELECT unnest([0.25, 0.50, 0.75, 0.90]) AS q)
SELECT YEAR AS year, CAST(q AS DOUBLE) AS quantile, v AS value
FROM r, q WHERE rn = greatest(ceil(n * q), 1)
