WITH dated AS (
    SELECT *, (yyyymm // 100 * 12 + yyyymm % 100)
        - max(yyyymm // 100 * 12 + yyyymm % 100) OVER () AS x
    FROM cwv_monthly
),
points AS (
    SELECT origin, device, x, avg(p75_lcp) AS y
    FROM dated
    WHERE device IN ('phone', 'desktop', 'tablet') AND p75_lcp IS NOT NULL
    GROUP BY ALL
),
lines AS (
    SELECT
        origin, device, count(*) AS months_used, max(y) FILTER (x = 0) AS latest_lcp,
        avg(x) AS mean_x, avg(y) AS mean_y, covar_pop(x, y) / var_pop(x) AS slope
    FROM points
    GROUP BY ALL
)
SELECT
    origin, device, months_used, latest_lcp,
    mean_y - slope * mean_x AS fitted_lcp,
    mean_y + slope * (1 - mean_x) AS forecast_lcp
FROM lines
WHERE months_used >= 6 AND latest_lcp IS NOT NULL
