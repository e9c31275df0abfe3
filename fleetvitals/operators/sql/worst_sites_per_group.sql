WITH sites AS (
    SELECT yyyymm, dealer_group, metric, origin, max(p75) AS value
    FROM cwv_monthly,
        (VALUES ('lcp', p75_lcp), ('inp', p75_inp), ('cls', p75_cls)) AS m (metric, p75)
    WHERE device IN ('phone', 'desktop', 'tablet') AND dealer_group <> '' AND p75 IS NOT NULL
    GROUP BY ALL
)
SELECT
    yyyymm, dealer_group, metric,
    row_number() OVER (PARTITION BY yyyymm, dealer_group, metric ORDER BY value DESC, origin) AS place,
    origin, value
FROM sites
QUALIFY place <= 5
