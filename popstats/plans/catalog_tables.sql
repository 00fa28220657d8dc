-- Rows of each saved table.
SELECT 'area_counts' AS table_name, count(*) AS row_count FROM area_counts
UNION ALL SELECT 'state_codes', count(*) FROM state_codes
UNION ALL SELECT 'county_names', count(*) FROM county_names
