SELECT
    yyyymm, origin, device, dealer_name, dealer_group, platform_version,
    p75_lcp::DOUBLE AS p75_lcp, p75_inp::DOUBLE AS p75_inp, p75_cls
FROM device_summary
JOIN origins USING (origin)
WHERE is_active
