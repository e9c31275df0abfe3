WITH devices AS (
    SELECT origin, yyyymm, metric, device, avg(a) AS a, avg(b) AS b, avg(c) AS c
    FROM cwv_monthly, (
        VALUES ('lcp', fast_lcp, avg_lcp, slow_lcp), ('inp', fast_inp, avg_inp, slow_inp),
            ('cls', small_cls, medium_cls, large_cls)
    ) AS m (metric, a, b, c)
    WHERE device IN ('phone', 'desktop', 'tablet') AND m.a + m.b + m.c IS NOT NULL
    GROUP BY ALL
)
SELECT
    origin, yyyymm, metric,
    count(*) AS devices,
    100 * sum(a) / sum(a + b + c) AS good,
    100 * sum(b) / sum(a + b + c) AS needs_improvement,
    100 * sum(c) / sum(a + b + c) AS poor
FROM devices
GROUP BY ALL
HAVING round(sum(a + b + c), 12) > 0
