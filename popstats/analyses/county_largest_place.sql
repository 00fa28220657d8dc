SELECT STATE AS state, COUNTY AS county, YEAR AS year, PLACE AS place,
  (SELECT min(place_name) FROM place_names n
   WHERE try_cast(n.fips_state AS INT) = try_cast(r.STATE AS INT) AND try_cast(n.fips_place AS INT) = try_cast(r.PLACE AS INT)) AS place_name,
  PLACECC AS place_class, POP100 AS population, HU100 AS housing_units, AREALAND AS land_area
FROM (SELECT DISTINCT YEAR, STUSAB, LOGRECNO, STATE, COUNTY, PLACE, PLACECC, POP100, HU100, AREALAND
      FROM place_district_counts WHERE SUMLEV = '155' AND STATE || COUNTY || PLACE IS NOT NULL) r
QUALIFY row_number() OVER (PARTITION BY STATE, COUNTY, YEAR ORDER BY POP100 DESC NULLS LAST, PLACE, LOGRECNO) = 1
