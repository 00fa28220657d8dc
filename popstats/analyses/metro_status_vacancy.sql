-- County vacancy by metro, micro or outside status.
WITH s AS (
  SELECT MEMI, YEAR, count(DISTINCT {'s': STATE, 'c': COUNTY}) AS n, sum(H0010003) AS v, sum(H0010001) AS t
  FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '050' AND MEMI IS NOT NULL GROUP BY MEMI, YEAR
)
SELECT MEMI AS memi, YEAR AS year, n AS counties, CAST(v AS BIGINT) AS vacant_units, CAST(t AS BIGINT) AS total_units,
       CASE WHEN t = 0 THEN NULL ELSE CAST(v AS DOUBLE) / CAST(t AS DOUBLE) END AS vacancy_rate
FROM s
