WITH ratios AS (
    SELECT metric, bucket_sum / nullif(
        MAP {'phone': phonedensity, 'desktop': desktopdensity, 'tablet': tabletdensity}[device], 0
    ) AS ratio
    FROM cwv_monthly, (
        VALUES ('lcp', fast_lcp + avg_lcp + slow_lcp), ('inp', fast_inp + avg_inp + slow_inp),
            ('cls', small_cls + medium_cls + large_cls), ('fcp', fast_fcp + avg_fcp + slow_fcp),
            ('ttfb', fast_ttfb + avg_ttfb + slow_ttfb)
    ) AS m (metric, bucket_sum)
    WHERE fast_lcp IS NOT NULL
)
SELECT
    'ratio_' || metric AS check_name,
    avg(ratio) AS value,
    CASE WHEN value IS NULL THEN 'WARN' WHEN value BETWEEN 0.9 AND 1.1 THEN 'PASS' ELSE 'FAIL' END
        AS status
FROM unnest(['lcp', 'inp', 'cls', 'fcp', 'ttfb']) AS metrics (metric)
LEFT JOIN ratios USING (metric)
GROUP BY metric
