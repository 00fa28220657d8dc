-- The three tracts of each county whose diversity index changed most from 2010 to 2020.
WITH r AS (
  SELECT DISTINCT ON (YEAR, STUSAB, LOGRECNO) * FROM area_counts
  WHERE SUMLEV = '140' AND YEAR IN (2010, 2020) AND STATE IS NOT NULL AND COUNTY IS NOT NULL AND TRACT IS NOT NULL),
s AS (
  SELECT STATE, COUNTY, TRACT, YEAR, sum(P0010001) AS t, sum(P0010003) AS g3, sum(P0010004) AS g4, sum(P0010005) AS g5,
         sum(P0010006) AS g6, sum(P0010007) AS g7, sum(P0010008) AS g8, sum(P0010009) AS g9
  FROM r GROUP BY STATE, COUNTY, TRACT, YEAR),
d AS (
  SELECT STATE, COUNTY, TRACT, YEAR,
         CASE WHEN t = 0 THEN NULL ELSE 1 - ((g3::DOUBLE / t) ^ 2 + (g4::DOUBLE / t) ^ 2 + (g5::DOUBLE / t) ^ 2 + (g6::DOUBLE / t) ^ 2
              + (g7::DOUBLE / t) ^ 2 + (g8::DOUBLE / t) ^ 2 + (g9::DOUBLE / t) ^ 2) END AS di
  FROM s),
w AS (
  SELECT a.STATE AS state, a.COUNTY AS county, a.TRACT AS tract, a.di AS diversity_2010, b.di AS diversity_2020, b.di - a.di AS change
  FROM d a JOIN d b ON a.STATE = b.STATE AND a.COUNTY = b.COUNTY AND a.TRACT = b.TRACT AND a.YEAR = 2010 AND b.YEAR = 2020
  WHERE a.di IS NOT NULL AND b.di IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY state, county ORDER BY abs(change) DESC, tract ASC) AS rank FROM w)
SELECT state, county, CAST(rank AS INTEGER) AS rank, tract, diversity_2010, diversity_2020, change FROM ranked WHERE rank <= 3
