-- Urban area population, housing units and block groups from block-group records.
SELECT UA AS ua, YEAR AS year, CAST(sum(POP100) AS BIGINT) AS population, CAST(sum(HU100) AS BIGINT) AS housing_units,
       count(*) AS block_groups
FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV = '150' AND UA IS NOT NULL GROUP BY UA, YEAR
