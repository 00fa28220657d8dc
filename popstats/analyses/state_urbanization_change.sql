-- Urban share of each state's population per census, with the previous census's share and the change.
WITH r AS (
  SELECT DISTINCT ON (YEAR, STUSAB, LOGRECNO) * FROM area_counts WHERE SUMLEV = '085' AND UR IN ('U', 'R')),
s AS (
  SELECT STUSAB, YEAR, sum(POP100) FILTER (WHERE UR = 'U') AS known_urban,
         sum(POP100) FILTER (WHERE UR = 'R') AS known_rural,
         CASE WHEN count(*) FILTER (WHERE UR = 'U') = 0 THEN 0 ELSE known_urban END AS urban,
         CASE WHEN count(*) FILTER (WHERE UR = 'R') = 0 THEN 0 ELSE known_rural END AS rural
  FROM r GROUP BY STUSAB, YEAR),
sh AS (
  SELECT STUSAB, YEAR, known_urban, known_rural, urban::DOUBLE / nullif(urban + rural, 0)::DOUBLE AS share
  FROM s)
SELECT STUSAB AS stusab, YEAR AS year, CAST(known_urban AS BIGINT) AS urban_population,
       CAST(known_rural AS BIGINT) AS rural_population,
       share AS urban_share, lag(share) OVER (PARTITION BY STUSAB ORDER BY YEAR) AS prior_urban_share,
       share - lag(share) OVER (PARTITION BY STUSAB ORDER BY YEAR) AS share_change
FROM sh
