SELECT
    yyyymm, origin, device, dealer_name, dealer_group, platform_version,
    p75_lcp::DOUBLE AS p75_lcp, p75_inp::DOUBLE AS p75_inp, p75_cls,
    TIMESTAMP '2025-03-15 00:00:00' AS extracted_at
FROM device_summary
JOIN origins USING (origin)
ANTI JOIN cwv_monthly USING (yyyymm, origin)
WHERE is_active AND yyyymm IN (SELECT yyyymm FROM cwv_monthly)
