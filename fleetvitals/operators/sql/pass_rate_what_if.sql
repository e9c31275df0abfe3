WITH tried AS (
    SELECT
        metric, faster_by_pct,
        p75_lcp <= 2500 AND p75_inp <= 200 AND p75_cls <= 0.1 AS passes,
        p75_lcp::DECIMAL(24, 4) * if(metric IN ('lcp', 'all'), 100 - faster_by_pct, 100) <= 250000
        AND p75_inp::DECIMAL(24, 4) * if(metric IN ('inp', 'all'), 100 - faster_by_pct, 100) <= 20000
        AND p75_cls::DECIMAL(24, 4) * if(metric IN ('cls', 'all'), 100 - faster_by_pct, 100) <= 10
            AS would_pass
    FROM
        cwv_monthly,
        unnest(['lcp', 'inp', 'cls', 'all']) AS fixes(metric),
        unnest([5, 10, 20, 30, 50]::BIGINT[]) AS speed_ups(faster_by_pct)
    WHERE yyyymm = (SELECT max(yyyymm) FROM cwv_monthly)
        AND device IN ('phone', 'desktop', 'tablet')
)
SELECT
    metric, faster_by_pct,
    round(1000 * count(*) FILTER (would_pass) / count(*)) / 10 AS cwv_pass_pct,
    count(*) FILTER (would_pass) - count(*) FILTER (passes) AS rows_gained
FROM tried
GROUP BY metric, faster_by_pct
