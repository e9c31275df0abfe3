WITH reloaded AS (
    SELECT
        yyyymm, platform_version, origin, p75_lcp,
        epoch_us(extracted_at) = epoch_us(TIMESTAMP '2025-03-15') AS is_fresh
    FROM cwv_monthly
    QUALIFY yyyymm < max(yyyymm) OVER ()
    UNION ALL
    SELECT yyyymm, platform_version, origin, p75_lcp, true
    FROM device_summary
    JOIN origins USING (origin)
    WHERE is_active AND yyyymm = (SELECT max(yyyymm) FROM cwv_monthly)
)
SELECT
    yyyymm,
    platform_version,
    count(*) AS row_count,
    count(DISTINCT origin) AS origins,
    sum(p75_lcp) AS lcp_sum,
    count(*) FILTER (is_fresh) AS fresh_rows
FROM reloaded
GROUP BY ALL
