SELECT
    metric,
    row_number() OVER (
        PARTITION BY metric
        ORDER BY value DESC, origin, device, dealer_name, oem_brand, state,
            f.p75_lcp, f.p75_inp, f.p75_cls
    ) AS place,
    origin, dealer_name, oem_brand, state, device,
    round(f.p75_lcp::DECIMAL(18, 4))::DOUBLE AS p75_lcp,
    round(f.p75_inp::DECIMAL(18, 4))::DOUBLE AS p75_inp,
    round(f.p75_cls::DECIMAL(18, 4), 2)::DOUBLE AS p75_cls,
    if(f.p75_lcp <= 2500 AND f.p75_inp <= 200 AND f.p75_cls <= 0.1, 'PASS', 'FAIL') AS cwv_status
FROM (FROM cwv_monthly QUALIFY yyyymm = max(yyyymm) OVER ()) AS f,
    (VALUES ('lcp', f.p75_lcp), ('inp', f.p75_inp), ('cls', f.p75_cls)) AS m (metric, value)
WHERE device IN ('phone', 'desktop', 'tablet') AND value IS NOT NULL
QUALIFY place <= 25
