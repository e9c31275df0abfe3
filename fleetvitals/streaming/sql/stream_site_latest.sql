SELECT DISTINCT ON (origin, device)
    origin, device, yyyymm, p75_lcp, p75_inp, p75_cls,
    if(p75_lcp <= 2500 AND p75_inp <= 200 AND p75_cls <= 0.1, 'PASS', 'FAIL') AS cwv_status
FROM cwv_monthly
WHERE device IN ('phone', 'desktop', 'tablet')
ORDER BY origin, device, yyyymm DESC, extracted_at DESC NULLS LAST,
    p75_lcp DESC NULLS LAST, p75_inp DESC NULLS LAST, p75_cls DESC NULLS LAST
