WITH qualifying AS (
    FROM (SELECT *, yyyymm = max(yyyymm) OVER () AS is_newest FROM cwv_monthly)
    WHERE device IN ('phone', 'desktop', 'tablet') AND p75_lcp IS NOT NULL
)
SELECT origin, yyyymm, device, platform_version, p75_lcp, p75_inp, p75_cls, p75_fcp, p75_ttfb
FROM qualifying
WHERE origin = (SELECT first(origin ORDER BY p75_lcp DESC, origin) FROM qualifying WHERE is_newest)
ORDER BY yyyymm
