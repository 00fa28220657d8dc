-- State records: population and the seven race groups with percentage change.
WITH s AS (
  SELECT STUSAB, YEAR, sum(POP100) AS pop100, sum(P0010003) AS white, sum(P0010004) AS black, sum(P0010005) AS american_indian, sum(P0010006) AS asian, sum(P0010007) AS pacific_islander, sum(P0010008) AS other_race, sum(P0010009) AS two_or_more
  FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '040' GROUP BY STUSAB, YEAR
)
SELECT STUSAB AS stusab, YEAR AS year, CAST(pop100 AS BIGINT) AS pop100, CAST(white AS BIGINT) AS white, CAST(black AS BIGINT) AS black, CAST(american_indian AS BIGINT) AS american_indian, CAST(asian AS BIGINT) AS asian, CAST(pacific_islander AS BIGINT) AS pacific_islander, CAST(other_race AS BIGINT) AS other_race, CAST(two_or_more AS BIGINT) AS two_or_more,
       CASE WHEN lag(pop100) OVER (PARTITION BY STUSAB ORDER BY YEAR) = 0 THEN NULL ELSE CAST(pop100 - lag(pop100) OVER (PARTITION BY STUSAB ORDER BY YEAR) AS DOUBLE) / CAST(lag(pop100) OVER (PARTITION BY STUSAB ORDER BY YEAR) AS DOUBLE) * 100 END AS pop100_pct_change, CASE WHEN lag(white) OVER (PARTITION BY STUSAB ORDER BY YEAR) = 0 THEN NULL ELSE CAST(white - lag(white) OVER (PARTITION BY STUSAB ORDER BY YEAR) AS DOUBLE) / CAST(lag(white) OVER (PARTITION BY STUSAB ORDER BY YEAR) AS DOUBLE) * 100 END AS white_pct_change, CASE WHEN lag(black) OVER (PARTITION BY STUSAB ORDER BY YEAR) = 0 THEN NULL ELSE CAST(black - lag(black) OVER (PARTITION BY STUSAB ORDER BY YEAR) AS DOUBLE) / CAST(lag(black) OVER (PARTITION BY STUSAB ORDER BY YEAR) AS DOUBLE) * 100 END AS black_pct_change, CASE WHEN lag(american_indian) OVER (PARTITION BY STUSAB ORDER BY YEAR) = 0 THEN NULL ELSE CAST(american_indian - lag(american_indian) OVER (PARTITION BY STUSAB ORDER BY YEAR) AS DOUBLE) / CAST(lag(american_indian) OVER (PARTITION BY STUSAB ORDER BY YEAR) AS DOUBLE) * 100 END AS american_indian_pct_change, CASE WHEN lag(asian) OVER (PARTITION BY STUSAB ORDER BY YEAR) = 0 THEN NULL ELSE CAST(asian - lag(asian) OVER (PARTITION BY STUSAB ORDER BY YEAR) AS DOUBLE) / CAST(lag(asian) OVER (PARTITION BY STUSAB ORDER BY YEAR) AS DOUBLE) * 100 END AS asian_pct_change, CASE WHEN lag(pacific_islander) OVER (PARTITION BY STUSAB ORDER BY YEAR) = 0 THEN NULL ELSE CAST(pacific_islander - lag(pacific_islander) OVER (PARTITION BY STUSAB ORDER BY YEAR) AS DOUBLE) / CAST(lag(pacific_islander) OVER (PARTITION BY STUSAB ORDER BY YEAR) AS DOUBLE) * 100 END AS pacific_islander_pct_change, CASE WHEN lag(other_race) OVER (PARTITION BY STUSAB ORDER BY YEAR) = 0 THEN NULL ELSE CAST(other_race - lag(other_race) OVER (PARTITION BY STUSAB ORDER BY YEAR) AS DOUBLE) / CAST(lag(other_race) OVER (PARTITION BY STUSAB ORDER BY YEAR) AS DOUBLE) * 100 END AS other_race_pct_change, CASE WHEN lag(two_or_more) OVER (PARTITION BY STUSAB ORDER BY YEAR) = 0 THEN NULL ELSE CAST(two_or_more - lag(two_or_more) OVER (PARTITION BY STUSAB ORDER BY YEAR) AS DOUBLE) / CAST(lag(two_or_more) OVER (PARTITION BY STUSAB ORDER BY YEAR) AS DOUBLE) * 100 END AS two_or_more_pct_change
FROM s
