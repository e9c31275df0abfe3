WITH web AS (
    SELECT origin, device, sum(p75_lcp) / count(*) AS lcp
    FROM (FROM device_summary QUALIFY yyyymm = max(yyyymm) OVER ())
    WHERE device IN ('phone', 'desktop', 'tablet') AND p75_lcp IS NOT NULL
    GROUP BY ALL
)
SELECT
    origin, device, lcp AS p75_lcp,
    count(*) OVER (PARTITION BY device) AS web_size,
    rank() OVER (PARTITION BY device ORDER BY lcp) AS web_rank,
    100 * (rank() OVER (PARTITION BY device ORDER BY lcp DESC) - 1) / web_size AS faster_than_pct
FROM web
QUALIFY origin IN (SELECT origin FROM origins WHERE is_active)
