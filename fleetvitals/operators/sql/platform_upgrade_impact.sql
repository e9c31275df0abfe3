WITH months AS (
    SELECT
        origin, device, metric, yyyymm // 100 * 12 + yyyymm % 100 AS step,
        max(nullif(platform_version, '')) AS version, avg(p75) AS value
    FROM cwv_monthly,
        (VALUES ('lcp', p75_lcp), ('inp', p75_inp), ('cls', p75_cls)) AS m (metric, p75)
    WHERE device IN ('phone', 'desktop', 'tablet')
    GROUP BY ALL
    HAVING version IS NOT NULL AND value IS NOT NULL
)
SELECT
    earlier.version AS from_version, later.version AS to_version, metric,
    count(*) AS n, avg(earlier.value) AS mean_before, avg(later.value) AS mean_after
FROM months AS later
JOIN months AS earlier USING (origin, device, metric)
WHERE earlier.step = later.step - 1
GROUP BY ALL
