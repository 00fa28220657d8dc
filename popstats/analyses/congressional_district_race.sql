WITH recs AS (
  SELECT DISTINCT YEAR, STUSAB, LOGRECNO, STATE, CD, COLUMNS('^P00[1-4]')
  FROM place_district_counts WHERE SUMLEV = '500' AND STATE IS NOT NULL AND CD IS NOT NULL),
sums AS (
  SELECT STATE AS state, CD AS cd, YEAR AS year, SUM(COLUMNS('^(P00[1-4].*)$')) AS "\1" FROM recs GROUP BY ALL),
groups AS (
  SELECT state, cd, year, P0010001 AS total, P0020002 AS hispanics, P0030001 AS adults, P0040002 AS hispanic_adults,
    unnest(['white', 'black', 'american_indian', 'asian', 'pacific_islander', 'other_race', 'two_or_more']) AS race_group,
    unnest([P0010003, P0010004, P0010005, P0010006, P0010007, P0010008, P0010009]) AS everybody,
    unnest([P0020005, P0020006, P0020007, P0020008, P0020009, P0020010, P0020011]) AS not_hispanic,
    unnest([P0030003, P0030004, P0030005, P0030006, P0030007, P0030008,
            P0030010 + P0030026 + P0030047 + P0030063 + P0030070]) AS adult,
    unnest([P0030003 - P0040005, P0030004 - P0040006, P0030005 - P0040007,
            P0030006 - P0040008, P0030007 - P0040009, P0030008 - P0040010,
            P0040002 - (P0030003 + P0030004 + P0030005 + P0030006 + P0030007 + P0030008)
              + (P0040005 + P0040006 + P0040007 + P0040008 + P0040009 + P0040010)]) AS hispanic_adult
  FROM sums)
SELECT state, cd, year, 'all' AS ages, race_group, everybody AS population, (everybody) / nullif(total, 0) AS share,
  everybody - not_hispanic AS hispanic, (everybody - not_hispanic) / nullif(hispanics, 0) AS share_of_hispanic, hispanics / nullif(total, 0) AS hispanic_share
FROM groups
UNION ALL
SELECT state, cd, year, 'adult' AS ages, race_group, adult AS population, (adult) / nullif(adults, 0) AS share,
  hispanic_adult AS hispanic, (hispanic_adult) / nullif(hispanic_adults, 0) AS share_of_hispanic, hispanic_adults / nullif(adults, 0) AS hispanic_share
FROM groups
