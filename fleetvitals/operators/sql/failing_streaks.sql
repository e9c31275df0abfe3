WITH failing AS (
    SELECT origin, device, yyyymm, yyyymm // 100 * 12 + yyyymm % 100 AS step
    FROM cwv_monthly
    WHERE device IN ('phone', 'desktop', 'tablet')
    GROUP BY origin, device, yyyymm
    HAVING count(*) FILTER (p75_lcp <= 2500 AND p75_inp <= 200 AND p75_cls <= 0.1) = 0
),
starts AS (
    FROM failing ANTI JOIN (SELECT * REPLACE (step + 1 AS step) FROM failing) USING (origin, device, step)
),
ends AS (
    FROM failing ANTI JOIN (SELECT * REPLACE (step - 1 AS step) FROM failing) USING (origin, device, step)
)
SELECT
    s.origin, s.device, s.yyyymm AS first_month, e.yyyymm AS last_month,
    e.step - s.step + 1 AS months,
    e.yyyymm = (SELECT max(yyyymm) FROM cwv_monthly) AS ongoing
FROM starts AS s
ASOF JOIN ends AS e ON s.origin = e.origin AND s.device = e.device AND s.step <= e.step
WHERE months >= 3
