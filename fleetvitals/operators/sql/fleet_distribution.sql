WITH shares AS (
    SELECT metric, a / (a + b + c) AS a, b / (a + b + c) AS b, c / (a + b + c) AS c
    FROM (FROM cwv_monthly QUALIFY yyyymm = max(yyyymm) OVER ()), (
        VALUES ('lcp', fast_lcp, avg_lcp, slow_lcp), ('inp', fast_inp, avg_inp, slow_inp),
            ('cls', small_cls, medium_cls, large_cls)
    ) AS m (metric, a, b, c)
    WHERE device IN ('phone', 'desktop', 'tablet') AND round(m.a + m.b + m.c, 4) <> 0
)
SELECT
    metric,
    round(round(1000 * avg(a), 9)) / 10 AS good,
    round(round(1000 * avg(b), 9)) / 10 AS needs_improvement,
    round(round(1000 * avg(c), 9)) / 10 AS poor
FROM (VALUES ('lcp'), ('inp'), ('cls')) AS metrics (metric)
LEFT JOIN shares USING (metric)
GROUP BY ALL
