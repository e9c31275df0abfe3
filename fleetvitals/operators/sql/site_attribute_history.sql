WITH months AS (
    SELECT DISTINCT ON (origin, yyyymm)
        origin, yyyymm, [dealer_name, dealer_group, oem_brand, region, state, platform_version] AS a
    FROM cwv_monthly
    ORDER BY origin, yyyymm, dealer_name, dealer_group, oem_brand, region, state, platform_version
),
periods AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY origin ORDER BY yyyymm) AS period
    FROM (
        SELECT *, a IS DISTINCT FROM lag(a) OVER (PARTITION BY origin ORDER BY yyyymm) AS changed
        FROM months
    )
)
SELECT
    origin,
    min(yyyymm) AS valid_from,
    lead(min(yyyymm)) OVER (PARTITION BY origin ORDER BY period) AS valid_to,
    count(*) AS months_seen,
    a[1] AS dealer_name, a[2] AS dealer_group, a[3] AS oem_brand,
    a[4] AS region, a[5] AS state, a[6] AS platform_version
FROM periods
GROUP BY origin, period, a
