SELECT
    yyyymm,
    origin,
    device,
    ratings[1 + (p75_lcp > 2500)::INT + (p75_lcp > 4000)::INT] AS lcp_rating,
    ratings[1 + (p75_inp > 200)::INT + (p75_inp > 500)::INT] AS inp_rating,
    ratings[1 + (p75_cls > 0.1)::INT + (p75_cls > 0.25)::INT] AS cls_rating,
    ratings[1 + (p75_fcp > 1800)::INT + (p75_fcp > 3000)::INT] AS fcp_rating,
    ratings[1 + (p75_ttfb > 800)::INT + (p75_ttfb > 1800)::INT] AS ttfb_rating,
    if(p75_lcp <= 2500, 1, 0) AS lcp_pass,
    if(p75_inp <= 200, 1, 0) AS inp_pass,
    if(p75_cls <= 0.1, 1, 0) AS cls_pass,
    if(p75_fcp <= 1800, 1, 0) AS fcp_pass,
    if(p75_ttfb <= 800, 1, 0) AS ttfb_pass,
    if(p75_lcp <= 1800, 1, 0) AS lcp_target,
    if(p75_inp <= 100, 1, 0) AS inp_target,
    if(p75_cls <= 0.05, 1, 0) AS cls_target,
    if(lcp_pass + inp_pass + cls_pass = 3, 'PASS', 'FAIL') AS cwv_status
FROM (SELECT *, ['good', 'needs_improvement', 'poor'] AS ratings FROM cwv_monthly)
