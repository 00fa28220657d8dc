-- Housing shares, unit gap, decade and occupied-to-vacant ratio per record with a state.
SELECT YEAR, STUSAB, LOGRECNO, SUMLEV, CAST(H0010002 + H0010003 AS BIGINT) AS total_housing,
       CASE WHEN H0010002 + H0010003 = 0 THEN NULL ELSE CAST(H0010002 AS DOUBLE) / CAST(H0010002 + H0010003 AS DOUBLE) END * 100 AS occupied_pct,
       CASE WHEN H0010002 + H0010003 = 0 THEN NULL ELSE CAST(H0010003 AS DOUBLE) / CAST(H0010002 + H0010003 AS DOUBLE) END * 100 AS vacant_pct,
       CAST(HU100 - (H0010002 + H0010003) AS BIGINT) AS housing_diff,
       CAST(floor(YEAR / 10) * 10 AS BIGINT) AS decade,
       CASE WHEN H0010003 = 0 THEN NULL ELSE CAST(H0010002 AS DOUBLE) / CAST(H0010003 AS DOUBLE) END AS occupied_vacant_ratio
FROM (SELECT DISTINCT * FROM area_counts) WHERE STATE IS NOT NULL
