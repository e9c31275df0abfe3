WITH histograms AS (
    SELECT origin, yyyymm, m.*, nullif(round(a + b + c, 4), 0) AS whole
    FROM cwv_monthly, (
        VALUES ('lcp', fast_lcp, avg_lcp, slow_lcp), ('inp', fast_inp, avg_inp, slow_inp),
            ('cls', small_cls, medium_cls, large_cls)
    ) AS m (metric, a, b, c)
    WHERE device IN ('phone', 'desktop', 'tablet') AND a IS NOT NULL
)
SELECT
    origin,
    metric,
    make_timestamp(yyyymm // 100, yyyymm % 100, 1, 0, 0, 0) AS time,
    round(round(1000 * avg(a / whole), 9)) / 10 AS good,
    round(round(1000 * avg(b / whole), 9)) / 10 AS needs_improvement,
    round(round(1000 * avg(c / whole), 9)) / 10 AS poor
FROM histograms
GROUP BY ALL
