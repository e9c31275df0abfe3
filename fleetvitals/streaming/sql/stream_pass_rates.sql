SELECT
    yyyymm,
    device,
    count(*) AS row_count,
    round(1000 * count(*) FILTER (p75_lcp <= 2500) / count(*)) / 10 AS lcp_pass_pct,
    round(1000 * count(*) FILTER (p75_inp <= 200) / count(*)) / 10 AS inp_pass_pct,
    round(1000 * count(*) FILTER (p75_cls <= 0.1) / count(*)) / 10 AS cls_pass_pct,
    round(1000 * count(*) FILTER (p75_lcp <= 2500 AND p75_inp <= 200 AND p75_cls <= 0.1)
        / count(*)) / 10 AS cwv_pass_pct
FROM cwv_monthly
WHERE device IN ('phone', 'desktop', 'tablet')
GROUP BY ALL
