WITH months AS (
    SELECT origin, device, yyyymm, yyyymm // 100 * 12 + yyyymm % 100 AS step, max(p75_lcp) AS lcp
    FROM cwv_monthly
    WHERE device IN ('phone', 'desktop', 'tablet') AND p75_lcp IS NOT NULL
    GROUP BY origin, device, yyyymm
)
SELECT
    origin, device, now.yyyymm, now.lcp AS p75_lcp,
    median(recent.lcp) AS baseline, count(*) AS baseline_months
FROM months AS now
JOIN months AS recent USING (origin, device)
WHERE now.step - recent.step BETWEEN 1 AND 6
GROUP BY origin, device, now.yyyymm, now.lcp
HAVING baseline_months >= 3 AND round(now.lcp - 1.5 * baseline, 7) > 0
