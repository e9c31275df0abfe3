WITH amounts AS (
    SELECT origin, nav_type, yyyymm, sum(coalesce(amount, 0)::DECIMAL(18, 4)) AS amount
    FROM (FROM cwv_monthly QUALIFY yyyymm = max(yyyymm) OVER (PARTITION BY origin)), (
        VALUES ('navigate', nav_navigate), ('navigate_cache', nav_navigate_cache),
            ('reload', nav_reload), ('back_forward', nav_back_forward),
            ('back_forward_cache', nav_back_forward_cache), ('prerender', nav_prerender)
    ) AS n (nav_type, amount)
    WHERE device IN ('phone', 'desktop', 'tablet')
    GROUP BY ALL
)
SELECT origin, nav_type, yyyymm, 100 * amount / sum(amount) OVER site AS share
FROM amounts
WINDOW site AS (PARTITION BY origin)
QUALIFY sum(amount) OVER site > 0
