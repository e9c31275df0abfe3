WITH rated AS (
    SELECT DISTINCT
        origin, device, metric, yyyymm, yyyymm // 100 * 12 + yyyymm % 100 AS step,
        p75 > poor AS is_poor
    FROM cwv_monthly, (
        VALUES ('lcp', p75_lcp, 2500, 4000), ('inp', p75_inp, 200, 500), ('cls', p75_cls, 0.1, 0.25)
    ) AS m (metric, p75, good, poor)
    WHERE p75 <= good OR p75 > poor
)
SELECT
    origin, device, later.yyyymm,
    metric || if(later.is_poor, '_regression', '_improvement') AS category
FROM rated AS later
JOIN rated AS earlier USING (origin, device, metric)
WHERE earlier.step = later.step - 1 AND earlier.is_poor <> later.is_poor
