WITH newest AS (FROM cwv_monthly QUALIFY yyyymm = max(yyyymm) OVER ()),
selected AS (FROM newest WHERE device IN ('phone', 'desktop', 'tablet')),
sites AS (
    SELECT
        sum(p75_lcp::DECIMAL(18, 4) - 2500) <= 0
        AND sum(p75_inp::DECIMAL(18, 4) - 200) <= 0
        AND sum(p75_cls::DECIMAL(18, 4) - 0.1) <= 0 AS passes
    FROM selected
    WHERE p75_lcp + p75_inp + p75_cls IS NOT NULL
    GROUP BY origin
),
headline AS (
    SELECT
        (SELECT max(yyyymm) FROM newest) AS yyyymm,
        round(1000 * count(*) FILTER (p75_lcp <= 2500) / nullif(count(*), 0)) / 10 AS lcp_pass_pct,
        round(1000 * count(*) FILTER (p75_inp <= 200) / nullif(count(*), 0)) / 10 AS inp_pass_pct,
        round(1000 * count(*) FILTER (p75_cls <= 0.1) / nullif(count(*), 0)) / 10 AS cls_pass_pct,
        round(1000 * count(*) FILTER (p75_fcp <= 1800) / nullif(count(*), 0)) / 10 AS fcp_pass_pct,
        round(1000 * count(*) FILTER (p75_ttfb <= 800) / nullif(count(*), 0)) / 10 AS ttfb_pass_pct,
        (SELECT count(*) FROM sites WHERE passes) AS sites_pass,
        (SELECT count(*) FROM sites WHERE NOT passes) AS sites_fail,
        (SELECT count(DISTINCT origin) FROM newest) AS origins_with_data,
        (SELECT count(*) FROM origins WHERE is_active) AS total_origins
    FROM selected
)
SELECT *, round(1000 * origins_with_data / nullif(total_origins, 0)) / 10 AS coverage_pct
FROM headline
