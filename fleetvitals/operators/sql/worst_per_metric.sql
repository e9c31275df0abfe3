SELECT
    metric,
    row_number() OVER worst_first AS rank,
    origin, device, dealer_name, value
FROM (FROM cwv_monthly QUALIFY yyyymm = max(yyyymm) OVER ()),
    (VALUES ('lcp', p75_lcp), ('inp', p75_inp), ('cls', p75_cls)) AS m (metric, value)
WINDOW worst_first AS (PARTITION BY metric ORDER BY value DESC NULLS LAST, origin, device, dealer_name)
QUALIFY row_number() OVER worst_first <= 5
