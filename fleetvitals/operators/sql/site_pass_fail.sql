WITH sites AS (
    SELECT
        sum(p75_lcp::DECIMAL(18, 4) - 2500) <= 0
        AND sum(p75_inp::DECIMAL(18, 4) - 200) <= 0
        AND sum(p75_cls::DECIMAL(18, 4) - 0.1) <= 0 AS passes
    FROM (FROM cwv_monthly QUALIFY yyyymm = max(yyyymm) OVER ())
    WHERE device IN ('phone', 'desktop', 'tablet') AND p75_lcp + p75_inp + p75_cls IS NOT NULL
    GROUP BY origin
)
SELECT count(*) FILTER (passes) AS sites_pass, count(*) FILTER (NOT passes) AS sites_fail
FROM sites
