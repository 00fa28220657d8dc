-- County, state, region and nation totals per census.
SELECT YEAR AS year,
       CASE grouping(REGION, STATE, COUNTY) WHEN 0 THEN 'county' WHEN 1 THEN 'state' WHEN 3 THEN 'region' ELSE 'nation' END AS geo_level,
       REGION AS region, STATE AS state, COUNTY AS county,
       CAST(sum(POP100) AS BIGINT) AS population, CAST(sum(HU100) AS BIGINT) AS housing_units,
       count(DISTINCT {'s': STATE, 'c': COUNTY}) AS counties
FROM (SELECT DISTINCT * FROM area_counts)
WHERE SUMLEV = '050'
GROUP BY YEAR, ROLLUP (REGION, STATE, COUNTY)
