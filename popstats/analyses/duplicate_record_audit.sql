-- Records stored more than once and whether all their copies are equal.
WITH g AS (
  SELECT YEAR, STUSAB, LOGRECNO, count(*) AS copies FROM area_counts GROUP BY YEAR, STUSAB, LOGRECNO HAVING count(*) > 1
), d AS (
  SELECT YEAR, STUSAB, LOGRECNO, count(*) AS variants FROM (SELECT DISTINCT * FROM area_counts) GROUP BY YEAR, STUSAB, LOGRECNO
)
SELECT g.YEAR, g.STUSAB, g.LOGRECNO, g.copies, d.variants = 1 AS identical
FROM g JOIN d ON g.YEAR = d.YEAR AND g.STUSAB = d.STUSAB AND g.LOGRECNO = d.LOGRECNO
