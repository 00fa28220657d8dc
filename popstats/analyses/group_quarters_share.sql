-- Group quarters counts and shares per state where published.
WITH s AS (
  SELECT STUSAB, YEAR, sum(P0050003) AS correctional, sum(P0050004) AS juvenile, sum(P0050008) AS college, sum(P0050009) AS military, sum(POP100) AS pop,
         count(*) FILTER (WHERE P0050003 IS NOT NULL OR P0050004 IS NOT NULL OR P0050008 IS NOT NULL OR P0050009 IS NOT NULL) AS published
  FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '050' GROUP BY STUSAB, YEAR
)
SELECT STUSAB AS stusab, YEAR AS year, CAST(correctional AS BIGINT) AS correctional, CAST(juvenile AS BIGINT) AS juvenile, CAST(college AS BIGINT) AS college, CAST(military AS BIGINT) AS military, CAST(pop AS BIGINT) AS population,
       CASE WHEN pop = 0 THEN NULL ELSE CAST(correctional AS DOUBLE) / CAST(pop AS DOUBLE) END AS correctional_share, CASE WHEN pop = 0 THEN NULL ELSE CAST(juvenile AS DOUBLE) / CAST(pop AS DOUBLE) END AS juvenile_share, CASE WHEN pop = 0 THEN NULL ELSE CAST(college AS DOUBLE) / CAST(pop AS DOUBLE) END AS college_share, CASE WHEN pop = 0 THEN NULL ELSE CAST(military AS DOUBLE) / CAST(pop AS DOUBLE) END AS military_share
FROM s WHERE published > 0
