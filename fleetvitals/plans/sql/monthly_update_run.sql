WITH stored AS (FROM cwv_monthly WHERE yyyymm = (SELECT max(yyyymm) FROM device_summary)),
loaded AS (
    SELECT yyyymm, device, 'skip' AS action, COLUMNS('p75_') FROM stored
    UNION ALL BY NAME
    SELECT yyyymm, device, 'load' AS action, COLUMNS('p75_')
    FROM (FROM device_summary QUALIFY yyyymm = max(yyyymm) OVER ())
    JOIN origins USING (origin)
    WHERE is_active AND NOT EXISTS (FROM stored)
)
SELECT
    yyyymm, device, action,
    count(*) AS origins,
    round(sum(p75_lcp::DECIMAL(18, 4)) / count(p75_lcp)) AS avg_p75_lcp,
    round(sum(p75_inp::DECIMAL(18, 4)) / count(p75_inp)) AS avg_p75_inp,
    round(sum(p75_cls::DECIMAL(18, 4)) * 100 / count(p75_cls)) / 100 AS avg_p75_cls,
    round(sum(p75_fcp::DECIMAL(18, 4)) / count(p75_fcp)) AS avg_p75_fcp,
    round(sum(p75_ttfb::DECIMAL(18, 4)) / count(p75_ttfb)) AS avg_p75_ttfb
FROM loaded
GROUP BY ALL
