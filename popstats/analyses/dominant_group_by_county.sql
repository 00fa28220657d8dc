-- Largest race group of each county per census; ties to the group listed first.
WITH c AS (
  SELECT STATE, COUNTY, YEAR, sum(P0010001) AS P0010001, sum(P0010003) AS P0010003, sum(P0010004) AS P0010004, sum(P0010005) AS P0010005, sum(P0010006) AS P0010006, sum(P0010007) AS P0010007, sum(P0010008) AS P0010008, sum(P0010009) AS P0010009
  FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '050' GROUP BY STATE, COUNTY, YEAR
  HAVING sum(P0010001) > 0 AND sum(P0010003) IS NOT NULL AND sum(P0010004) IS NOT NULL AND sum(P0010005) IS NOT NULL AND sum(P0010006) IS NOT NULL AND sum(P0010007) IS NOT NULL AND sum(P0010008) IS NOT NULL AND sum(P0010009) IS NOT NULL
), u AS (
  SELECT STATE, COUNTY, YEAR, 0 AS pos, 'white' AS grp, P0010003 AS n, P0010001 AS total FROM c
  UNION ALL SELECT STATE, COUNTY, YEAR, 1 AS pos, 'black' AS grp, P0010004 AS n, P0010001 AS total FROM c
  UNION ALL SELECT STATE, COUNTY, YEAR, 2 AS pos, 'american_indian' AS grp, P0010005 AS n, P0010001 AS total FROM c
  UNION ALL SELECT STATE, COUNTY, YEAR, 3 AS pos, 'asian' AS grp, P0010006 AS n, P0010001 AS total FROM c
  UNION ALL SELECT STATE, COUNTY, YEAR, 4 AS pos, 'pacific_islander' AS grp, P0010007 AS n, P0010001 AS total FROM c
  UNION ALL SELECT STATE, COUNTY, YEAR, 5 AS pos, 'other_race' AS grp, P0010008 AS n, P0010001 AS total FROM c
  UNION ALL SELECT STATE, COUNTY, YEAR, 6 AS pos, 'two_or_more' AS grp, P0010009 AS n, P0010001 AS total FROM c
)
SELECT STATE AS state, COUNTY AS county, YEAR AS year, grp AS dominant_group, CAST(n AS BIGINT) AS group_population,
       CAST(n AS DOUBLE) / CAST(total AS DOUBLE) AS group_share
FROM u QUALIFY row_number() OVER (PARTITION BY STATE, COUNTY, YEAR ORDER BY n DESC, pos ASC) = 1
