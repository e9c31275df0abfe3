SELECT
    yyyymm,
    CASE grouping(region, state) WHEN 0 THEN 'state' WHEN 1 THEN 'region' ELSE 'fleet' END AS level,
    region,
    state,
    count(*) AS row_count,
    count(DISTINCT origin) AS sites,
    round(1000 * count(*) FILTER (p75_lcp <= 2500 AND p75_inp <= 200 AND p75_cls <= 0.1)
        / count(*)) / 10 AS cwv_pass_pct,
    round(sum(p75_lcp::DECIMAL(18, 4)) / count(p75_lcp)) AS avg_p75_lcp
FROM cwv_monthly
WHERE device IN ('phone', 'desktop', 'tablet')
GROUP BY yyyymm, ROLLUP (region, state)
