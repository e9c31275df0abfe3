WITH dated AS (
    SELECT *, max(yyyymm // 100 * 12 + yyyymm % 100) OVER ()
        - (yyyymm // 100 * 12 + yyyymm % 100) AS age
    FROM cwv_monthly
),
-- Every statistic is the mean of one value per row, rounded to a whole number of 1/scale.
steps AS (
    SELECT stat, age, scale, round(sum(x::DECIMAL(18, 4)) * scale / count(x)) AS steps
    FROM dated, (
        VALUES
            ('cwv_pass_rate', if(p75_lcp <= 2500 AND p75_inp <= 200 AND p75_cls <= 0.1, 100, 0), 10),
            ('lcp_pass_rate', if(p75_lcp <= 2500, 100, 0), 10),
            ('inp_pass_rate', if(p75_inp <= 200, 100, 0), 10),
            ('cls_pass_rate', if(p75_cls <= 0.1, 100, 0), 10),
            ('fcp_pass_rate', if(p75_fcp <= 1800, 100, 0), 10),
            ('ttfb_pass_rate', if(p75_ttfb <= 800, 100, 0), 10),
            ('lcp_target_rate', if(p75_lcp <= 1800, 100, 0), 10),
            ('inp_target_rate', if(p75_inp <= 100, 100, 0), 10),
            ('cls_target_rate', if(p75_cls <= 0.05, 100, 0), 10),
            ('avg_p75_lcp', p75_lcp, 1),
            ('avg_p75_inp', p75_inp, 1),
            ('avg_p75_cls', p75_cls, 1000),
            ('avg_p75_fcp', p75_fcp, 1),
            ('avg_p75_ttfb', p75_ttfb, 1)
    ) AS s (stat, x, scale)
    WHERE age <= 1
    GROUP BY stat, age, scale
),
figures AS (
    SELECT stat, steps / scale AS figure FROM steps WHERE age = 0
    UNION ALL
    SELECT stat || '_delta', (max(steps) FILTER (age = 0) - max(steps) FILTER (age = 1)) / scale
    FROM steps
    GROUP BY stat, scale
),
covered AS (
    SELECT
        (SELECT count(DISTINCT origin) FROM dated WHERE age = 0) AS origins_with_data,
        (SELECT count(DISTINCT origin) FROM origins WHERE is_active) AS total_active_origins
)
SELECT
    covered.*,
    round(1000 * origins_with_data / nullif(total_active_origins, 0)) / 10 AS coverage_pct,
    wide.*
FROM covered
POSITIONAL JOIN (
    FROM figures PIVOT (max(figure) FOR stat IN (
        cwv_pass_rate, lcp_pass_rate, inp_pass_rate, cls_pass_rate, fcp_pass_rate, ttfb_pass_rate,
        lcp_target_rate, inp_target_rate, cls_target_rate,
        avg_p75_lcp, avg_p75_inp, avg_p75_cls, avg_p75_fcp, avg_p75_ttfb,
        cwv_pass_rate_delta, lcp_pass_rate_delta, inp_pass_rate_delta, cls_pass_rate_delta,
        fcp_pass_rate_delta, ttfb_pass_rate_delta,
        lcp_target_rate_delta, inp_target_rate_delta, cls_target_rate_delta,
        avg_p75_lcp_delta, avg_p75_inp_delta, avg_p75_cls_delta, avg_p75_fcp_delta,
        avg_p75_ttfb_delta
    ))
) AS wide
