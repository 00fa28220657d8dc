-- Geography records without segments and segment records without geography, per year and state.
WITH g AS (
  SELECT TRY_CAST(regexp_extract(file_name, '(\d{4})\.pl$', 1) AS INTEGER) AS y, CAST(record AS VARCHAR) AS t FROM geo_lines
), geo AS (
  SELECT y,
         CASE WHEN y = 2020 THEN nullif(split_part(t, '|', 2), '') ELSE nullif(trim(substr(t, 7, 2)), '') END AS stusab,
         TRY_CAST(trim(CASE WHEN y = 2020 THEN split_part(t, '|', 8) ELSE substr(t, 19, 7) END) AS BIGINT) AS logrecno
  FROM g
), s AS (
  SELECT TRY_CAST(regexp_extract(file_name, '(\d{4})\.pl$', 1) AS INTEGER) AS y,
         TRY_CAST(regexp_extract(file_name, '(\d)\d{4}\.pl$', 1) AS INTEGER) AS seg, record FROM segment_lines
), seg AS (
  SELECT y, seg, nullif(trim(split_part(record, CASE WHEN y = 2020 THEN '|' ELSE ',' END, 2)), '') AS stusab,
         TRY_CAST(trim(split_part(record, CASE WHEN y = 2020 THEN '|' ELSE ',' END, 5)) AS BIGINT) AS logrecno
  FROM s
), k AS (
  SELECT y, stusab, logrecno, true AS g, false AS s1, false AS s2, false AS s3 FROM geo
  UNION ALL SELECT y, stusab, logrecno, false, seg = 1, seg = 2, seg = 3 FROM seg
), r AS (
  SELECT y, stusab, logrecno, bool_or(g) AS g, bool_or(s1) AS s1, bool_or(s2) AS s2, bool_or(s3) AS s3
  FROM k WHERE y IS NOT NULL AND stusab IS NOT NULL AND logrecno IS NOT NULL GROUP BY y, stusab, logrecno
)
SELECT y AS year, stusab, count(*) FILTER (WHERE g) AS geo_records,
       count(*) FILTER (WHERE g AND NOT s1) AS missing_segment1, count(*) FILTER (WHERE g AND NOT s2) AS missing_segment2,
       CASE WHEN y = 2020 THEN count(*) FILTER (WHERE g AND NOT s3) END AS missing_segment3,
       count(*) FILTER (WHERE NOT g) AS orphan_segment_records
FROM r GROUP BY y, stusab
