-- Summary of the county records of each state per census.
WITH c AS (SELECT DISTINCT ON (YEAR, STUSAB, LOGRECNO) * FROM area_counts WHERE SUMLEV = '050'),
s AS (
  SELECT STUSAB, YEAR, sum(POP100) AS pop, sum(HU100) AS hu, sum(H0010001) AS total_units, sum(H0010002) AS occupied,
         sum(AREALAND) AS land, sum(P0010001) AS p1, sum(P0020002) AS hisp, sum(P0020005) AS nhw, sum(P0030001) AS adults,
         sum(P0010003) AS g3, sum(P0010004) AS g4, sum(P0010005) AS g5, sum(P0010006) AS g6,
         sum(P0010007) AS g7, sum(P0010008) AS g8, sum(P0010009) AS g9
  FROM c GROUP BY STUSAB, YEAR)
SELECT STUSAB AS stusab, CAST(YEAR AS INTEGER) AS year, CAST(pop AS BIGINT) AS population, CAST(hu AS BIGINT) AS housing_units,
       CASE WHEN total_units = 0 THEN NULL ELSE occupied::DOUBLE / total_units::DOUBLE * 100 END AS occupied_pct,
       land::DOUBLE * 0.0000003861 AS land_sq_miles,
       CASE WHEN land = 0 THEN NULL ELSE pop::DOUBLE / (land::DOUBLE * 0.0000003861) END AS density,
       CASE WHEN p1 = 0 THEN NULL ELSE hisp::DOUBLE / p1::DOUBLE END AS hispanic_share,
       CASE WHEN p1 = 0 THEN NULL ELSE nhw::DOUBLE / p1::DOUBLE END AS nh_white_share,
       CASE WHEN p1 = 0 THEN NULL ELSE adults::DOUBLE / p1::DOUBLE END AS adult_share,
       CASE WHEN p1 = 0 THEN NULL ELSE 1 - ((g3::DOUBLE / p1) ^ 2 + (g4::DOUBLE / p1) ^ 2 + (g5::DOUBLE / p1) ^ 2
            + (g6::DOUBLE / p1) ^ 2 + (g7::DOUBLE / p1) ^ 2 + (g8::DOUBLE / p1) ^ 2 + (g9::DOUBLE / p1) ^ 2) END AS diversity_index
FROM s
