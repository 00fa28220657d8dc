WITH recs AS (
  SELECT DISTINCT YEAR, STUSAB, LOGRECNO, STATE, COUNTY, COLUMNS('^P00[1-4]')
  FROM area_counts WHERE SUMLEV = '050' AND STATE IS NOT NULL AND COUNTY IS NOT NULL),
sums AS (SELECT STATE, COUNTY, YEAR, SUM(COLUMNS('^(P00[1-4].*)$')) AS "\1" FROM recs GROUP BY ALL),
counts AS (
  SELECT STATE, COUNTY, YEAR, 'all' AS ages, P0010001 AS total,
    unnest(['white', 'black', 'american_indian', 'asian', 'pacific_islander', 'other_race', 'two_or_more'] || ['hispanic', 'non_hispanic']) AS group_name,
    unnest([P0010003, P0010004, P0010005, P0010006, P0010007, P0010008, P0010009, P0020002, P0020003]) AS n
  FROM sums
  UNION ALL
  SELECT STATE, COUNTY, YEAR, 'adult', P0030001,
    unnest(['white', 'black', 'american_indian', 'asian', 'pacific_islander', 'other_race', 'two_or_more'] || ['hispanic', 'non_hispanic']),
    unnest([P0030003, P0030004, P0030005, P0030006, P0030007, P0030008,
            P0030010 + P0030026 + P0030047 + P0030063 + P0030070, P0040002, P0030001 - P0040002])
  FROM sums),
measured AS (
  SELECT *, 'count' AS measure, n::DOUBLE AS value FROM counts
  UNION ALL SELECT *, 'share', n / nullif(total, 0) FROM counts),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY YEAR, ages, group_name, measure ORDER BY value DESC, STATE, COUNTY) AS rank
  FROM measured WHERE value IS NOT NULL),
names AS (
  SELECT TRY_CAST(fips_state AS INT) AS s, TRY_CAST(fips_county AS INT) AS c, MIN(county_name) AS county_name
  FROM county_names GROUP BY ALL)
SELECT YEAR AS year, ages, group_name, measure, rank, STATE AS state, COUNTY AS county, county_name, value
FROM ranked LEFT JOIN names ON s = TRY_CAST(STATE AS INT) AND c = TRY_CAST(COUNTY AS INT)
WHERE rank <= 10
