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
),
verdicts AS (
    SELECT
        'ratio_' || metric AS check_name,
        avg(ratio) AS value,
        CASE WHEN value IS NULL THEN 'WARN' WHEN value BETWEEN 0.9 AND 1.1 THEN 'PASS' ELSE 'FAIL' END
            AS status
    FROM unnest(['lcp', 'inp', 'cls', 'fcp', 'ttfb']) AS metrics (metric)
    LEFT JOIN ratios USING (metric)
    GROUP BY metric
    UNION ALL
    SELECT 'registry_rows', count(*), if(count(*) > 0, 'PASS', 'FAIL') FROM origins
    UNION ALL
    SELECT 'active_rows', count(*), 'INFO' FROM origins WHERE is_active
    UNION ALL
    SELECT 'months', count(DISTINCT yyyymm), if(count(*) > 0, 'PASS', 'FAIL') FROM cwv_monthly
    UNION ALL
    SELECT 'null_keys', count(*), if(count(*) = 0, 'PASS', 'FAIL')
    FROM cwv_monthly
    WHERE origin IS NULL OR yyyymm IS NULL
    UNION ALL
    SELECT 'null_devices', count(*), 'INFO' FROM cwv_monthly WHERE device IS NULL
    UNION ALL
    SELECT
        'coverage_pct',
        round(1000 * count(DISTINCT origin)
            / (SELECT nullif(count(*), 0) FROM origins WHERE is_active)) / 10,
        'INFO'
    FROM (FROM cwv_monthly QUALIFY yyyymm = max(yyyymm) OVER ())
)
FROM verdicts
UNION ALL
SELECT 'overall', count(*), if(count(*) = 0, 'PASS', 'FAIL') FROM verdicts WHERE status = 'FAIL'
