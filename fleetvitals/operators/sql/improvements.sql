WITH measured AS (
    SELECT origin, device, dealer_name, yyyymm // 100 * 12 + yyyymm % 100 AS step, m.*
    FROM cwv_monthly, (
        VALUES ('lcp', p75_lcp, 2500, 4000, 0), ('inp', p75_inp, 200, 500, 0),
            ('cls', p75_cls, 0.1, 0.25, 3)
    ) AS m (metric, p75, good, poor, places)
)
SELECT
    metric || '_improvement' AS category, origin, device, later.dealer_name,
    later.p75 AS current_value, earlier.p75 AS prev_value,
    round((round(later.p75 * 1e4) - round(earlier.p75 * 1e4)) / 10 ** (4 - places))
        / 10 ** places AS delta
FROM measured AS later
JOIN measured AS earlier USING (origin, device, metric, good, poor, places)
WHERE later.step = (SELECT max(step) FROM measured) AND earlier.step = later.step - 1
    AND earlier.p75 > poor AND later.p75 <= good
ORDER BY category, delta
