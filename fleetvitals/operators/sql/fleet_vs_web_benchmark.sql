SELECT
    yyyymm, device, rank, in_fleet,
    count(*) AS row_count,
    count(DISTINCT origin) AS sites,
    round(1000 * count(*) FILTER (p75_lcp <= 2500 AND p75_inp <= 200 AND p75_cls <= 0.1)
        / count(*)) / 10 AS cwv_pass_pct,
    round(sum(p75_lcp) / count(p75_lcp)) AS avg_p75_lcp,
    round(sum(p75_inp) / count(p75_inp)) AS avg_p75_inp,
    round(sum(p75_cls::DECIMAL(18, 4)) * 1000 / count(p75_cls)) / 1000 AS avg_p75_cls
FROM (SELECT *, origin IN (SELECT origin FROM origins WHERE is_active) AS in_fleet FROM device_summary)
WHERE device IN ('phone', 'desktop', 'tablet')
GROUP BY ALL
