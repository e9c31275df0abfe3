WITH RECURSIVE rated AS (
    SELECT
        origin, device, metric, yyyymm, yyyymm // 100 * 12 + yyyymm % 100 AS step,
        max((p75 > good)::INT + (p75 > poor)::INT) AS rating
    FROM cwv_monthly, (
        VALUES ('lcp', p75_lcp, 2500, 4000), ('inp', p75_inp, 200, 500), ('cls', p75_cls, 0.1, 0.25)
    ) AS m (metric, p75, good, poor)
    WHERE device IN ('phone', 'desktop', 'tablet') AND p75 IS NOT NULL
    GROUP BY origin, device, metric, yyyymm
),
chances AS (
    SELECT
        metric, earlier.rating, later.rating AS next_rating,
        count(*) / sum(count(*)) OVER (PARTITION BY metric, earlier.rating) AS chance
    FROM rated AS later
    JOIN rated AS earlier USING (origin, device, metric)
    WHERE earlier.step = later.step - 1
    GROUP BY metric, earlier.rating, later.rating
),
projected AS (
    SELECT
        metric, 0::BIGINT AS months_ahead, rating,
        count(*) / sum(count(*)) OVER (PARTITION BY metric) AS share
    FROM rated
    WHERE yyyymm = (SELECT max(yyyymm) FROM cwv_monthly)
    GROUP BY metric, rating
    UNION ALL
    SELECT metric, months_ahead + 1, coalesce(next_rating, rating), sum(share * coalesce(chance, 1))
    FROM projected
    LEFT JOIN chances USING (metric, rating)
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT
    metric,
    months_ahead,
    sum(if(rating = 0, share, 0)) AS good,
    sum(if(rating = 1, share, 0)) AS needs_improvement,
    sum(if(rating = 2, share, 0)) AS poor
FROM projected
GROUP BY ALL
