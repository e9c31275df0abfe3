WITH dated AS (SELECT *, yyyymm // 100 * 12 + yyyymm % 100 AS step FROM cwv_monthly)
SELECT
    'lcp_increase' AS category, origin, device, later.dealer_name,
    later.p75_lcp AS current_value, earlier.p75_lcp AS prev_value,
    round(current_value::DECIMAL(18, 4) - prev_value::DECIMAL(18, 4))::DOUBLE AS delta
FROM dated AS later
JOIN dated AS earlier USING (origin, device)
WHERE later.step = (SELECT max(step) FROM dated) AND earlier.step = later.step - 1
    AND current_value > prev_value
ORDER BY delta DESC, origin, device, later.dealer_name, current_value, prev_value
LIMIT 10
