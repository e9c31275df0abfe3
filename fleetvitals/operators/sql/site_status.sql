SELECT
    origin,
    round(sum(p75_lcp::DECIMAL(18, 4)) / count(p75_lcp)) AS p75_lcp_ms,
    round(sum(p75_inp::DECIMAL(18, 4)) / count(p75_inp)) AS p75_inp_ms,
    round(sum(p75_cls::DECIMAL(18, 4)) * 100 / count(p75_cls)) / 100 AS p75_cls
FROM (SELECT origin, max(yyyymm) AS yyyymm FROM cwv_monthly GROUP BY origin)
LEFT JOIN (FROM cwv_monthly WHERE device IN ('phone', 'desktop', 'tablet')) USING (origin, yyyymm)
GROUP BY origin
