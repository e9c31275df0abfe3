WITH numbered AS MATERIALIZED (
    SELECT
        origin, device, dealer_name, p75_lcp, p75_inp, p75_cls,
        row_number() OVER (ORDER BY origin, device, dealer_name, p75_lcp, p75_inp, p75_cls) AS tie
    FROM (FROM cwv_monthly QUALIFY yyyymm = max(yyyymm) OVER ())
)
SELECT
    * EXCLUDE (tie),
    row_number() OVER (ORDER BY p75_lcp DESC NULLS LAST, tie) AS lcp_rank,
    row_number() OVER (ORDER BY p75_inp DESC NULLS LAST, tie) AS inp_rank,
    row_number() OVER (ORDER BY p75_cls DESC NULLS LAST, tie) AS cls_rank
FROM numbered
QUALIFY least(lcp_rank, inp_rank, cls_rank) <= 5
ORDER BY lcp_rank
