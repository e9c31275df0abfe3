SELECT
    round(1000 * count(*) FILTER (p75_lcp <= 2500) / nullif(count(*), 0)) / 10 AS lcp_pass_pct,
    round(1000 * count(*) FILTER (p75_inp <= 200) / nullif(count(*), 0)) / 10 AS inp_pass_pct,
    round(1000 * count(*) FILTER (p75_cls <= 0.1) / nullif(count(*), 0)) / 10 AS cls_pass_pct,
    round(1000 * count(*) FILTER (p75_fcp <= 1800) / nullif(count(*), 0)) / 10 AS fcp_pass_pct,
    round(1000 * count(*) FILTER (p75_ttfb <= 800) / nullif(count(*), 0)) / 10 AS ttfb_pass_pct
FROM (FROM cwv_monthly QUALIFY yyyymm = max(yyyymm) OVER ())
WHERE device IN ('phone', 'desktop', 'tablet')
