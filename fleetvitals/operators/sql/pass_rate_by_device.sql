SELECT
    device,
    count(DISTINCT origin) AS sites,
    round(1000 * count(*) FILTER (p75_lcp <= 2500) / count(*)) / 10 AS lcp_pass_pct,
    round(1000 * count(*) FILTER (p75_inp <= 200) / count(*)) / 10 AS inp_pass_pct,
    round(1000 * count(*) FILTER (p75_cls <= 0.1) / count(*)) / 10 AS cls_pass_pct,
    round(1000 * count(*) FILTER (p75_lcp <= 2500 AND p75_inp <= 200 AND p75_cls <= 0.1)
        / count(*)) / 10 AS cwv_pass_pct,
    round(sum(p75_lcp::DECIMAL(18, 4)) / count(p75_lcp)) AS avg_lcp,
    round(sum(p75_inp::DECIMAL(18, 4)) / count(p75_inp)) AS avg_inp,
    round(sum(p75_cls::DECIMAL(18, 4)) * 100 / count(p75_cls)) / 100 AS avg_cls
FROM (FROM cwv_monthly QUALIFY yyyymm = max(yyyymm) OVER ())
WHERE device IN ('phone', 'desktop', 'tablet')
GROUP BY ALL
ORDER BY device
