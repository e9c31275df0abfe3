WITH scored AS (
    SELECT
        yyyymm, dealer_group, yyyymm // 100 * 12 + yyyymm % 100 AS step,
        count(*) AS row_count,
        count(DISTINCT origin) AS sites,
        round(1000 * count(*) FILTER (p75_lcp <= 2500 AND p75_inp <= 200 AND p75_cls <= 0.1)
            / count(*)) / 10 AS pct,
        median(p75_lcp) AS median_lcp
    FROM cwv_monthly
    WHERE device IN ('phone', 'desktop', 'tablet') AND dealer_group <> ''
    GROUP BY yyyymm, dealer_group
)
SELECT
    g.yyyymm, g.dealer_group, g.row_count, g.sites,
    g.pct AS cwv_pass_pct, earlier.pct AS prev_pass_pct, g.median_lcp,
    rank() OVER (PARTITION BY g.yyyymm ORDER BY g.pct DESC) AS place
FROM scored AS g
LEFT JOIN scored AS earlier ON earlier.dealer_group = g.dealer_group AND earlier.step = g.step - 1
