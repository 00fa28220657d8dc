WITH recs AS (
  SELECT DISTINCT YEAR, STUSAB, LOGRECNO, STATE, PLACE, POP100
  FROM place_district_counts
  WHERE SUMLEV = '160' AND STATE IS NOT NULL AND PLACE IS NOT NULL AND PLACECC LIKE 'C%'),
names AS (
  SELECT TRY_CAST(fips_state AS INT) AS s, TRY_CAST(fips_place AS INT) AS p, MIN(place_name) AS place_name
  FROM place_names GROUP BY ALL),
sums AS (
  SELECT STATE AS state, PLACE AS place, YEAR AS year, SUM(POP100) AS population FROM recs GROUP BY ALL),
compared AS (
  SELECT *, lag(population) OVER (PARTITION BY state, place ORDER BY year) AS previous_population FROM sums)
SELECT state, place, year, place_name, population, previous_population, population - previous_population AS change,
  (population - previous_population) / nullif(previous_population, 0) * 100 AS growth_pct
FROM compared LEFT JOIN names ON s = TRY_CAST(state AS INT) AND p = TRY_CAST(place AS INT)
