SELECT
    make_timestamp(yyyymm // 100, yyyymm % 100, 1, 0, 0, 0) AS time,
    round(1000 * count(*) FILTER (p75_lcp <= 2500) / count(*)) / 10 AS lcp_good_pct,
    round(1000 * count(*) FILTER (p75_inp <= 200) / count(*)) / 10 AS inp_good_pct,
    round(1000 * count(*) FILTER (p75_cls <= 0.1) / count(*)) / 10 AS cls_good_pct
FROM cwv_monthly
WHERE device IN ('phone', 'desktop', 'tablet')
GROUP BY ALL
ORDER BY time
