WITH months AS (
    SELECT
        origin, device, yyyymm // 100 * 12 + yyyymm % 100 AS step,
        bool_or(coalesce(p75_lcp <= 2500 AND p75_inp <= 200 AND p75_cls <= 0.1, false)) AS passes,
        max(dealer_group) AS dealer_group, max(region) AS region, max(state) AS state,
        max(platform_version) AS platform_version
    FROM cwv_monthly
    GROUP BY origin, device, step
),
series AS (
    SELECT now.*
    FROM months AS now
    JOIN months AS was USING (origin, device)
    WHERE now.step = (SELECT max(step) FROM months) AND was.step = now.step - 1 AND was.passes
        AND device IN ('phone', 'desktop', 'tablet')
),
cohorts AS (
    SELECT
        attribute, value, count(*) AS at_risk, count(*) FILTER (NOT passes) AS fell,
        nullif((SELECT count(*) FROM series) - at_risk, 0) AS others,
        (SELECT count(*) FROM series WHERE NOT passes) - fell AS others_fell
    FROM series, LATERAL (
        VALUES ('device', device), ('dealer_group', dealer_group), ('region', region),
            ('state', state), ('platform_version', platform_version)
    ) AS traits(attribute, value)
    WHERE value <> ''
    GROUP BY attribute, value
)
SELECT
    attribute, value, at_risk, fell,
    round(1000 * fell / at_risk) / 10 AS fell_pct,
    round(1000 * others_fell / others) / 10 AS others_fell_pct,
    (fell / at_risk - others_fell / others)
        / nullif(sqrt(pooled * (1 - pooled) * (1 / at_risk + 1 / others)), 0) AS z_score
FROM (SELECT *, (fell + others_fell) / (at_risk + others) AS pooled FROM cohorts)
