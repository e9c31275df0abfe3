SELECT
    metric,
    make_timestamp(yyyymm // 100, yyyymm % 100, 1, 0, 0, 0) AS time,
    round(sum(p75::DECIMAL(18, 4)) * scale / count(*)) / scale AS avg_p75
FROM cwv_monthly, (
    VALUES ('lcp', p75_lcp, 1), ('inp', p75_inp, 1), ('cls', p75_cls, 100),
        ('fcp', p75_fcp, 1), ('ttfb', p75_ttfb, 1)
) AS m (metric, p75, scale)
WHERE device IN ('phone', 'desktop', 'tablet') AND p75 IS NOT NULL
GROUP BY metric, yyyymm, scale
ORDER BY time, metric
