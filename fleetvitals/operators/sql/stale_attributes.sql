WITH compared AS (
    SELECT
        yyyymm,
        origin IN (SELECT origin FROM origins WHERE is_active) AS is_listed,
        EXISTS (
            FROM origins AS site
            WHERE site.is_active
                AND site.origin = fact.origin
                AND site.dealer_name IS NOT DISTINCT FROM fact.dealer_name
                AND site.dealer_group IS NOT DISTINCT FROM fact.dealer_group
                AND site.oem_brand IS NOT DISTINCT FROM fact.oem_brand
                AND site.region IS NOT DISTINCT FROM fact.region
                AND site.state IS NOT DISTINCT FROM fact.state
                AND site.platform_version IS NOT DISTINCT FROM fact.platform_version
        ) AS agrees
    FROM cwv_monthly AS fact
)
SELECT
    yyyymm,
    count(*) AS row_count,
    count(*) FILTER (agrees) AS current_rows,
    count(*) FILTER (is_listed AND NOT agrees) AS outdated_rows,
    count(*) FILTER (NOT is_listed) AS unlisted_rows
FROM compared
GROUP BY yyyymm
