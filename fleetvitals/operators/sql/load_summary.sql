SELECT
    yyyymm,
    device,
    count(*) AS origins,
    round(sum(p75_lcp::DECIMAL(18, 4)) / count(p75_lcp)) AS avg_p75_lcp,
    round(sum(p75_inp::DECIMAL(18, 4)) / count(p75_inp)) AS avg_p75_inp,
    round(sum(p75_cls::DECIMAL(18, 4)) * 100 / count(p75_cls)) / 100 AS avg_p75_cls,
    round(sum(p75_fcp::DECIMAL(18, 4)) / count(p75_fcp)) AS avg_p75_fcp,
    round(sum(p75_ttfb::DECIMAL(18, 4)) / count(p75_ttfb)) AS avg_p75_ttfb
FROM (FROM cwv_monthly QUALIFY yyyymm = max(yyyymm) OVER ())
GROUP BY ALL
