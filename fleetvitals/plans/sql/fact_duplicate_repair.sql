SELECT
    yyyymm, origin, device,
    count(*) OVER same_key - 1 AS rows_removed,
    dealer_name, p75_lcp, p75_inp, p75_cls,
    make_timestamp(epoch_us(extracted_at)) AS extracted_at
FROM cwv_monthly AS fact
WINDOW same_key AS (PARTITION BY yyyymm, origin, device)
QUALIFY rows_removed > 0 AND 1 = row_number() OVER (
    same_key ORDER BY fact.extracted_at DESC NULLS LAST, dealer_name, p75_lcp, p75_inp, p75_cls
)
