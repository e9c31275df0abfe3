WITH calendar AS (
    SELECT step // 12 * 100 + step % 12 + 1 AS wanted
    FROM (SELECT unnest(range(2023 * 12, max(yyyymm // 100 * 12 + yyyymm % 100))) AS step FROM device_summary)
),
counts AS (
    SELECT
        wanted,
        (SELECT count(*) FROM cwv_monthly WHERE yyyymm = wanted) AS stored,
        (SELECT count(*) FROM device_summary JOIN origins USING (origin)
            WHERE is_active AND yyyymm = wanted) AS available
    FROM calendar
)
SELECT
    wanted AS yyyymm,
    stored AS existing_rows,
    if(stored > 0, 'skip', 'load') AS action,
    if(stored > 0, 0, available) AS rows_added,
    stored + rows_added AS rows_after
FROM counts
