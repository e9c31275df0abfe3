WITH calendar AS (
    SELECT step // 12 * 100 + step % 12 + 1 AS yyyymm
    FROM (
        SELECT unnest(range(2024 * 12 + 7, max(yyyymm // 100 * 12 + yyyymm % 100))) AS step
        FROM device_summary
    )
),
planned AS (
    SELECT yyyymm, count(origin) AS existing_rows, count(calendar.yyyymm) > 0 AS in_range
    FROM calendar
    FULL JOIN cwv_monthly USING (yyyymm)
    GROUP BY 1
),
rebuilt AS (
    SELECT yyyymm, origin, dealer_group FROM cwv_monthly ANTI JOIN calendar USING (yyyymm)
    UNION ALL
    SELECT yyyymm, origin, dealer_group
    FROM device_summary JOIN origins USING (origin) JOIN calendar USING (yyyymm)
    WHERE is_active
)
SELECT
    yyyymm,
    existing_rows,
    CASE WHEN NOT in_range THEN 'keep' WHEN existing_rows > 0 THEN 'replace' ELSE 'load' END AS action,
    count(origin) AS rows_after,
    count(DISTINCT origin) AS origins_after,
    count(DISTINCT dealer_group) AS groups_after
FROM planned
LEFT JOIN rebuilt USING (yyyymm)
GROUP BY ALL
