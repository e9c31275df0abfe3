WITH summed AS (
    SELECT
        *,
        nullif(round(fast_lcp + avg_lcp + slow_lcp, 4), 0) AS lcp,
        nullif(round(fast_inp + avg_inp + slow_inp, 4), 0) AS inp,
        nullif(round(small_cls + medium_cls + large_cls, 4), 0) AS cls,
        nullif(round(fast_fcp + avg_fcp + slow_fcp, 4), 0) AS fcp,
        nullif(round(fast_ttfb + avg_ttfb + slow_ttfb, 4), 0) AS ttfb
    FROM cwv_monthly
)
SELECT
    yyyymm, origin, device,
    fast_lcp / lcp AS lcp_good, avg_lcp / lcp AS lcp_middle, slow_lcp / lcp AS lcp_poor,
    fast_inp / inp AS inp_good, avg_inp / inp AS inp_middle, slow_inp / inp AS inp_poor,
    small_cls / cls AS cls_good, medium_cls / cls AS cls_middle, large_cls / cls AS cls_poor,
    fast_fcp / fcp AS fcp_good, avg_fcp / fcp AS fcp_middle, slow_fcp / fcp AS fcp_poor,
    fast_ttfb / ttfb AS ttfb_good, avg_ttfb / ttfb AS ttfb_middle, slow_ttfb / ttfb AS ttfb_poor
FROM summed
