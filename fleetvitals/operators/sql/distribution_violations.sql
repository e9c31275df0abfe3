WITH histograms AS (
    SELECT
        yyyymm, origin, device, metric,
        (a + b + c)::DECIMAL(18, 4) AS total,
        MAP {'phone': phonedensity, 'desktop': desktopdensity, 'tablet': tabletdensity}[device]
            AS density
    FROM cwv_monthly, (
        VALUES ('lcp', fast_lcp, avg_lcp, slow_lcp), ('inp', fast_inp, avg_inp, slow_inp),
            ('cls', small_cls, medium_cls, large_cls), ('fcp', fast_fcp, avg_fcp, slow_fcp),
            ('ttfb', fast_ttfb, avg_ttfb, slow_ttfb)
    ) AS m (metric, a, b, c)
    WHERE device IN ('phone', 'desktop', 'tablet') AND coalesce(a, b, c) IS NOT NULL
)
SELECT
    yyyymm, origin, device, metric,
    CASE
        WHEN total IS NULL THEN 'incomplete'
        WHEN coalesce(density, 0) <= 0 THEN 'no_density'
        WHEN abs(total - density::DECIMAL(18, 4)) * 10 > density::DECIMAL(18, 4) THEN 'out_of_range'
    END AS problem,
    total::DOUBLE AS bucket_sum,
    density
FROM histograms
WHERE problem IS NOT NULL
