WITH stored AS (
    SELECT
        yyyymm, origin, device, count(*) AS n,
        list_sort(list(DISTINCT [p75_lcp, p75_inp, p75_cls, p75_fcp, p75_ttfb])) AS readings
    FROM cwv_monthly
    WHERE yyyymm IN (SELECT yyyymm FROM device_summary)
    GROUP BY ALL
),
expected AS (
    SELECT
        yyyymm, origin, device, count(*) AS n,
        list_sort(list(DISTINCT [p75_lcp, p75_inp, p75_cls, p75_fcp, p75_ttfb])) AS readings
    FROM device_summary
    JOIN origins USING (origin)
    WHERE is_active AND yyyymm IN (SELECT yyyymm FROM cwv_monthly)
    GROUP BY ALL
)
SELECT
    coalesce(s.yyyymm, e.yyyymm) AS yyyymm,
    coalesce(s.origin, e.origin) AS origin,
    coalesce(s.device, e.device) AS device,
    CASE
        WHEN s.n IS NULL THEN 'missing'
        WHEN e.n IS NULL THEN 'surplus'
        WHEN s.readings IS DISTINCT FROM e.readings THEN 'restated'
        WHEN s.n <> e.n THEN 'count_differs'
    END AS finding,
    coalesce(s.n, 0) AS stored_rows,
    coalesce(e.n, 0) AS expected_rows
FROM stored AS s
FULL JOIN expected AS e
    ON s.yyyymm = e.yyyymm AND s.origin = e.origin AND s.device IS NOT DISTINCT FROM e.device
WHERE finding IS NOT NULL
