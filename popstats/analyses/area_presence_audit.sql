-- Counties missing from at least one census.
SELECT STATE AS state, COUNTY AS county, bool_or(YEAR = 2000) AS in_2000, bool_or(YEAR = 2010) AS in_2010, bool_or(YEAR = 2020) AS in_2020
FROM area_counts WHERE SUMLEV = '050' GROUP BY STATE, COUNTY
HAVING NOT (bool_or(YEAR = 2000) AND bool_or(YEAR = 2010) AND bool_or(YEAR = 2020))
