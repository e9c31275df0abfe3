WITH active AS (
    SELECT rtrim(origin, '/') AS site
    FROM registry_export
    WHERE site <> ''
    QUALIFY line_no = min(line_no) OVER (PARTITION BY site)
        AND coalesce(lower(trim(is_active, ' ')) NOT IN ('false', 'no', '0'), true)
),
months AS (
    SELECT
        yyyymm,
        count(*) AS row_count,
        count(DISTINCT site) AS origins,
        (SELECT count(*) FROM active) AS active_sites
    FROM device_summary
    JOIN active ON origin = site
    WHERE yyyymm >= 202301
    GROUP BY yyyymm
)
SELECT *, round(1000 * origins / active_sites) / 10 AS coverage_pct FROM months
