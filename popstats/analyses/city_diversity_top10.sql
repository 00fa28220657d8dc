WITH recs AS (
  SELECT DISTINCT YEAR, STUSAB, LOGRECNO, STATE, PLACE, COLUMNS('^P00[13]')
  FROM place_district_counts
  WHERE SUMLEV = '160' AND STATE IS NOT NULL AND PLACE IS NOT NULL AND PLACECC LIKE 'C%'),
names AS (
  SELECT TRY_CAST(fips_state AS INT) AS s, TRY_CAST(fips_place AS INT) AS p, MIN(place_name) AS place_name
  FROM place_names GROUP BY ALL),
sums AS (
  SELECT STATE AS state, PLACE AS place, YEAR AS year, SUM(COLUMNS('^(P00[13].*)$')) AS "\1" FROM recs GROUP BY ALL),
groups AS (
  SELECT state, place, year, 'all' AS ages, P0010001 AS total,
    unnest([P0010003, P0010004, P0010005, P0010006, P0010007, P0010008, P0010009]) AS n FROM sums
  UNION ALL
  SELECT state, place, year, 'adult', P0030001,
    unnest([P0030003, P0030004, P0030005, P0030006, P0030007, P0030008,
            P0030010 + P0030026 + P0030047 + P0030063 + P0030070]) FROM sums),
scored AS (
  SELECT state, place, year, ages, 1 - SUM(pow(n / nullif(total, 0), 2)) AS diversity_index
  FROM groups GROUP BY ALL HAVING COUNT(n) = 7),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, ages ORDER BY diversity_index DESC, state, place) AS rank
  FROM scored WHERE diversity_index IS NOT NULL)
SELECT year, ages, rank, state, place, place_name, diversity_index
FROM ranked LEFT JOIN names ON s = TRY_CAST(state AS INT) AND p = TRY_CAST(place AS INT)
WHERE rank <= 10
