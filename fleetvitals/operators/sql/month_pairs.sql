WITH dated AS (SELECT *, yyyymm // 100 * 12 + yyyymm % 100 AS step FROM cwv_monthly)
SELECT
    origin, device, later.dealer_name,
    later.p75_lcp AS current_lcp, earlier.p75_lcp AS prev_lcp,
    later.p75_inp AS current_inp, earlier.p75_inp AS prev_inp,
    later.p75_cls AS current_cls, earlier.p75_cls AS prev_cls
FROM dated AS later
JOIN dated AS earlier USING (origin, device)
WHERE later.step = (SELECT max(step) FROM dated) AND earlier.step = later.step - 1
