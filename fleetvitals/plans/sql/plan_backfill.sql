WITH calendar AS (
    SELECT step // 12 * 100 + step % 12 + 1 AS yyyymm
    FROM (SELECT unnest(range(2023 * 12, max(yyyymm // 100 * 12 + yyyymm % 100))) AS step FROM device_summary)
)
SELECT yyyymm, count(origin) AS existing_rows, if(existing_rows > 0, 'skip', 'load') AS action
FROM calendar
LEFT JOIN cwv_monthly USING (yyyymm)
GROUP BY yyyymm
ORDER BY yyyymm
