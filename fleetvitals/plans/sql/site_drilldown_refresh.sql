WITH latest AS (FROM cwv_monthly QUALIFY yyyymm = max(yyyymm) OVER (PARTITION BY origin)),
info AS (
    SELECT DISTINCT ON (origin) origin, yyyymm, dealer_name, oem_brand, state, platform_version
    FROM latest
    ORDER BY ALL
),
status AS (
    SELECT
        origin,
        round(sum(p75_lcp::DECIMAL(18, 4)) / count(p75_lcp)) AS p75_lcp_ms,
        round(sum(p75_inp::DECIMAL(18, 4)) / count(p75_inp)) AS p75_inp_ms,
        round(sum(p75_cls::DECIMAL(18, 4)) * 100 / count(p75_cls)) / 100 AS p75_cls
    FROM latest
    WHERE device IN ('phone', 'desktop', 'tablet')
    GROUP BY origin
)
FROM info LEFT JOIN status USING (origin)
