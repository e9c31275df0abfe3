WITH months AS (
    SELECT
        origin, device, metric, yyyymm, yyyymm // 100 * 12 + yyyymm % 100 AS step,
        max(p75) AS value, max(p75) <= max(good) AS is_good, max(p75) > max(poor) AS is_poor
    FROM cwv_monthly, (
        VALUES ('lcp', p75_lcp, 2500, 4000), ('inp', p75_inp, 200, 500), ('cls', p75_cls, 0.1, 0.25)
    ) AS m (metric, p75, good, poor)
    WHERE device IN ('phone', 'desktop', 'tablet')
    GROUP BY origin, device, metric, yyyymm
),
good AS (FROM months WHERE is_good)
SELECT
    fall.origin, fall.device, fall.metric, fall.yyyymm,
    earlier.value AS prev_value, fall.value AS current_value,
    min(again.yyyymm) AS recovered_month, min(again.step - fall.step) AS months_to_recover
FROM months AS fall
JOIN good AS earlier
    ON (earlier.origin, earlier.device, earlier.metric) = (fall.origin, fall.device, fall.metric)
    AND earlier.step = fall.step - 1
LEFT JOIN good AS again
    ON (again.origin, again.device, again.metric) = (fall.origin, fall.device, fall.metric)
    AND again.step > fall.step
WHERE fall.is_poor
GROUP BY ALL
