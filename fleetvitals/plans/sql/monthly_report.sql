WITH dated AS (
    SELECT *, max(yyyymm // 100 * 12 + yyyymm % 100) OVER ()
        - (yyyymm // 100 * 12 + yyyymm % 100) AS age
    FROM cwv_monthly
    -- A row of neither month keeps every statistic in the result when the table is empty.
    UNION ALL BY NAME
    SELECT -1 AS age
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
)
SELECT
    (SELECT printf('%d-%02d', max(yyyymm) // 100, max(yyyymm) % 100) FROM cwv_monthly) AS month_label,
    stat,
    max(steps) FILTER (age = 0) / scale AS value,
    (max(steps) FILTER (age = 0) - max(steps) FILTER (age = 1)) / scale AS delta,
    ['worse', 'flat', 'better'][2 + sign(delta) * if(stat LIKE 'avg%', -1, 1)] AS direction
FROM steps
GROUP BY stat, scale
