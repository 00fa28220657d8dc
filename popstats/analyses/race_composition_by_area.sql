WITH recs AS (
  SELECT DISTINCT YEAR, STUSAB, LOGRECNO, SUMLEV, STATE, REGION, COUNTY, MEMI, UR, COLUMNS('^P00[1-4]')
  FROM area_counts WHERE SUMLEV IN ('050', '085')),
placed AS (
  SELECT 'state' AS breakdown, STATE AS area, * FROM recs WHERE SUMLEV = '050'
  UNION ALL SELECT 'region', REGION, * FROM recs WHERE SUMLEV = '050'
  UNION ALL SELECT 'county', STATE || COUNTY, * FROM recs WHERE SUMLEV = '050'
  UNION ALL SELECT 'metro_status', MEMI, * FROM recs WHERE SUMLEV = '050'
  UNION ALL SELECT 'urban_rural', UR, * FROM recs WHERE SUMLEV = '085'),
sums AS (
  SELECT breakdown, area, YEAR AS year, SUM(COLUMNS('^(P00[1-4].*)$')) AS "\1"
  FROM placed WHERE area IS NOT NULL GROUP BY ALL),
groups AS (
  SELECT breakdown, area, year, P0010001 AS total, P0020002 AS hispanics, P0030001 AS adults, P0040002 AS hispanic_adults,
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
SELECT breakdown, area, year, 'all' AS ages, race_group, everybody AS population, (everybody) / nullif(total, 0) AS share,
  everybody - not_hispanic AS hispanic, (everybody - not_hispanic) / nullif(hispanics, 0) AS share_of_hispanic
FROM groups
UNION ALL
SELECT breakdown, area, year, 'adult' AS ages, race_group, adult AS population, (adult) / nullif(adults, 0) AS share,
  hispanic_adult AS hispanic, (hispanic_adult) / nullif(hispanic_adults, 0) AS share_of_hispanic
FROM groups
UNION ALL
SELECT breakdown, area, year, 'minor' AS ages, race_group, everybody - adult AS population, (everybody - adult) / nullif((total - adults), 0) AS share,
  everybody - not_hispanic - hispanic_adult AS hispanic, (everybody - not_hispanic - hispanic_adult) / nullif((hispanics - hispanic_adults), 0) AS share_of_hispanic
FROM groups
