-- NULL counts of every column per census year.
WITH u AS (
  SELECT YEAR, 'FILEID' AS column_name, count(*) AS rows, count(*) - count(FILEID) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'STUSAB' AS column_name, count(*) AS rows, count(*) - count(STUSAB) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'SUMLEV' AS column_name, count(*) AS rows, count(*) - count(SUMLEV) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'LOGRECNO' AS column_name, count(*) AS rows, count(*) - count(LOGRECNO) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'REGION' AS column_name, count(*) AS rows, count(*) - count(REGION) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'STATE' AS column_name, count(*) AS rows, count(*) - count(STATE) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'COUNTY' AS column_name, count(*) AS rows, count(*) - count(COUNTY) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'CONCIT' AS column_name, count(*) AS rows, count(*) - count(CONCIT) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'TRACT' AS column_name, count(*) AS rows, count(*) - count(TRACT) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'CBSA' AS column_name, count(*) AS rows, count(*) - count(CBSA) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'MEMI' AS column_name, count(*) AS rows, count(*) - count(MEMI) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'CSA' AS column_name, count(*) AS rows, count(*) - count(CSA) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'METDIV' AS column_name, count(*) AS rows, count(*) - count(METDIV) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'UA' AS column_name, count(*) AS rows, count(*) - count(UA) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'UATYPE' AS column_name, count(*) AS rows, count(*) - count(UATYPE) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'UR' AS column_name, count(*) AS rows, count(*) - count(UR) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'VTD' AS column_name, count(*) AS rows, count(*) - count(VTD) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'AREALAND' AS column_name, count(*) AS rows, count(*) - count(AREALAND) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'AREAWATR' AS column_name, count(*) AS rows, count(*) - count(AREAWATR) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'POP100' AS column_name, count(*) AS rows, count(*) - count(POP100) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'HU100' AS column_name, count(*) AS rows, count(*) - count(HU100) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0010001' AS column_name, count(*) AS rows, count(*) - count(P0010001) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0010003' AS column_name, count(*) AS rows, count(*) - count(P0010003) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0010004' AS column_name, count(*) AS rows, count(*) - count(P0010004) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0010005' AS column_name, count(*) AS rows, count(*) - count(P0010005) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0010006' AS column_name, count(*) AS rows, count(*) - count(P0010006) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0010007' AS column_name, count(*) AS rows, count(*) - count(P0010007) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0010008' AS column_name, count(*) AS rows, count(*) - count(P0010008) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0010009' AS column_name, count(*) AS rows, count(*) - count(P0010009) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0010026' AS column_name, count(*) AS rows, count(*) - count(P0010026) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0010047' AS column_name, count(*) AS rows, count(*) - count(P0010047) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0010063' AS column_name, count(*) AS rows, count(*) - count(P0010063) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0010070' AS column_name, count(*) AS rows, count(*) - count(P0010070) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0020002' AS column_name, count(*) AS rows, count(*) - count(P0020002) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0020003' AS column_name, count(*) AS rows, count(*) - count(P0020003) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0020005' AS column_name, count(*) AS rows, count(*) - count(P0020005) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0020006' AS column_name, count(*) AS rows, count(*) - count(P0020006) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0020007' AS column_name, count(*) AS rows, count(*) - count(P0020007) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0020008' AS column_name, count(*) AS rows, count(*) - count(P0020008) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0020009' AS column_name, count(*) AS rows, count(*) - count(P0020009) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0020010' AS column_name, count(*) AS rows, count(*) - count(P0020010) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0020011' AS column_name, count(*) AS rows, count(*) - count(P0020011) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0020012' AS column_name, count(*) AS rows, count(*) - count(P0020012) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0020028' AS column_name, count(*) AS rows, count(*) - count(P0020028) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0020049' AS column_name, count(*) AS rows, count(*) - count(P0020049) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0020065' AS column_name, count(*) AS rows, count(*) - count(P0020065) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0020072' AS column_name, count(*) AS rows, count(*) - count(P0020072) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0030001' AS column_name, count(*) AS rows, count(*) - count(P0030001) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0030003' AS column_name, count(*) AS rows, count(*) - count(P0030003) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0030004' AS column_name, count(*) AS rows, count(*) - count(P0030004) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0030005' AS column_name, count(*) AS rows, count(*) - count(P0030005) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0030006' AS column_name, count(*) AS rows, count(*) - count(P0030006) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0030007' AS column_name, count(*) AS rows, count(*) - count(P0030007) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0030008' AS column_name, count(*) AS rows, count(*) - count(P0030008) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0030010' AS column_name, count(*) AS rows, count(*) - count(P0030010) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0030026' AS column_name, count(*) AS rows, count(*) - count(P0030026) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0030047' AS column_name, count(*) AS rows, count(*) - count(P0030047) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0030063' AS column_name, count(*) AS rows, count(*) - count(P0030063) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0030070' AS column_name, count(*) AS rows, count(*) - count(P0030070) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0040002' AS column_name, count(*) AS rows, count(*) - count(P0040002) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0040005' AS column_name, count(*) AS rows, count(*) - count(P0040005) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0040006' AS column_name, count(*) AS rows, count(*) - count(P0040006) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0040007' AS column_name, count(*) AS rows, count(*) - count(P0040007) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0040008' AS column_name, count(*) AS rows, count(*) - count(P0040008) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0040009' AS column_name, count(*) AS rows, count(*) - count(P0040009) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0040010' AS column_name, count(*) AS rows, count(*) - count(P0040010) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'H0010001' AS column_name, count(*) AS rows, count(*) - count(H0010001) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'H0010002' AS column_name, count(*) AS rows, count(*) - count(H0010002) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'H0010003' AS column_name, count(*) AS rows, count(*) - count(H0010003) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0050003' AS column_name, count(*) AS rows, count(*) - count(P0050003) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0050004' AS column_name, count(*) AS rows, count(*) - count(P0050004) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0050008' AS column_name, count(*) AS rows, count(*) - count(P0050008) AS nulls FROM area_counts GROUP BY YEAR
  UNION ALL
  SELECT YEAR, 'P0050009' AS column_name, count(*) AS rows, count(*) - count(P0050009) AS nulls FROM area_counts GROUP BY YEAR
)
SELECT YEAR AS year, column_name, rows, nulls, CAST(nulls AS DOUBLE) / CAST(rows AS DOUBLE) AS null_share FROM u
