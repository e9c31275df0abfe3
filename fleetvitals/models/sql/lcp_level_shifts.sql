WITH months AS (
    SELECT origin, device, yyyymm, max(p75_lcp) AS lcp
    FROM cwv_monthly
    WHERE device IN ('phone', 'desktop', 'tablet') AND p75_lcp IS NOT NULL
    GROUP BY origin, device, yyyymm
),
cuts AS (
    SELECT
        origin, device, cut.yyyymm,
        count(*) FILTER (seen.yyyymm < cut.yyyymm) AS months_before,
        count(*) FILTER (seen.yyyymm >= cut.yyyymm) AS months_after,
        avg(seen.lcp) FILTER (seen.yyyymm < cut.yyyymm) AS lcp_before,
        avg(seen.lcp) FILTER (seen.yyyymm >= cut.yyyymm) AS lcp_after,
        1 - (
            months_before * var_pop(seen.lcp) FILTER (seen.yyyymm < cut.yyyymm)
            + months_after * var_pop(seen.lcp) FILTER (seen.yyyymm >= cut.yyyymm)
        ) / nullif(count(*) * var_pop(seen.lcp), 0) AS explained,
        regr_r2(seen.lcp, seen.yyyymm // 100 * 12 + seen.yyyymm % 100) AS line_explained,
        arg_max(seen.lcp, seen.yyyymm) AS last_lcp
    FROM months AS cut
    JOIN months AS seen USING (origin, device)
    GROUP BY origin, device, cut.yyyymm
),
best AS (
    FROM cuts
    WHERE months_before >= 3 AND months_after >= 3 AND explained >= 0.6
    QUALIFY row_number() OVER (
        PARTITION BY origin, device ORDER BY round(explained, 12) DESC, yyyymm
    ) = 1
)
SELECT * EXCLUDE (line_explained, last_lcp)
FROM best
WHERE explained > line_explained + 1e-9
    AND round(abs(lcp_after - lcp_before), 8) >= 250
    AND round(abs(last_lcp - lcp_before) - abs(last_lcp - lcp_after), 7) > 0
