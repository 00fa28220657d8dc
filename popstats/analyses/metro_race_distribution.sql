-- Mean racial shares of metro areas and their state parts per level, MEMI and year.
SELECT SUMLEV AS sumlev, MEMI AS memi, YEAR AS year,
       avg(CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010003 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END) AS avg_white_share, avg(CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010004 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END) AS avg_black_share, avg(CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010005 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END) AS avg_american_indian_share, avg(CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010006 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END) AS avg_asian_share, avg(CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010007 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END) AS avg_pacific_islander_share, avg(CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010008 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END) AS avg_other_race_share, avg(CASE WHEN P0010001 = 0 THEN NULL ELSE CAST(P0010009 AS DOUBLE) / CAST(P0010001 AS DOUBLE) END) AS avg_two_or_more_share,
       count(*) FILTER (WHERE P0010001 > 0) AS areas
FROM (SELECT DISTINCT * FROM area_counts) WHERE SUMLEV IN ('310', '320') GROUP BY SUMLEV, MEMI, YEAR
