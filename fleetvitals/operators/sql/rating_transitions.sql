WITH rated AS (
    SELECT
        origin, device, metric, yyyymm, yyyymm // 100 * 12 + yyyymm % 100 AS step,
        CASE
            WHEN count(p75) = 0 THEN 'unknown'
            WHEN sum(p75::DECIMAL(18, 4) - good) <= 0 THEN 'good'
            WHEN sum(p75::DECIMAL(18, 4) - poor) > 0 THEN 'poor'
            ELSE 'needs_improvement'
        END AS rating
    FROM cwv_monthly, (
        VALUES ('lcp', p75_lcp, 2500, 4000), ('inp', p75_inp, 200, 500), ('cls', p75_cls, 0.1, 0.25)
    ) AS m (metric, p75, good, poor)
    WHERE device IN ('phone', 'desktop', 'tablet')
    GROUP BY origin, device, metric, yyyymm
),
moves AS (
    SELECT
        later.yyyymm, metric, earlier.rating AS from_rating, later.rating AS to_rating,
        count(*) AS n
    FROM rated AS later
    JOIN rated AS earlier USING (origin, device, metric)
    WHERE earlier.step = later.step - 1
    GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY yyyymm, metric, from_rating) AS share FROM moves
