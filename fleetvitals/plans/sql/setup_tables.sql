SELECT
    'origins' AS table_name,
    count(*) AS column_count,
    string_agg(lower(column_name), ',' ORDER BY lower(column_name)) AS column_names,
    NULL::VARCHAR AS partition_column,
    (SELECT count(*) FROM origins) AS row_count
FROM (DESCRIBE origins)
UNION ALL
SELECT
    'cwv_monthly',
    count(*),
    string_agg(lower(column_name), ',' ORDER BY lower(column_name)),
    'yyyymm',
    (SELECT count(*) FROM cwv_monthly)
FROM (DESCRIBE cwv_monthly)
