WITH stored AS (FROM cwv_monthly WHERE yyyymm = (SELECT max(yyyymm) FROM device_summary))
SELECT * REPLACE (make_timestamp(epoch_us(extracted_at)) AS extracted_at) FROM stored
UNION ALL BY NAME
SELECT
    COLUMNS(lambda name: name NOT LIKE 'navigation%'),
    COLUMNS('navigation_types_(.*)') AS "nav_\1",
    TIMESTAMP '2025-03-15' AS extracted_at
FROM (FROM device_summary QUALIFY yyyymm = max(yyyymm) OVER ())
JOIN (SELECT * EXCLUDE (is_active, tags, added_at, updated_at) FROM origins WHERE is_active)
    USING (origin)
WHERE NOT EXISTS (FROM stored)
