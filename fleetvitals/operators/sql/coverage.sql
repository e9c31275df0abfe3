WITH newest AS (FROM cwv_monthly QUALIFY yyyymm = max(yyyymm) OVER ()),
counts AS (
    SELECT
        (SELECT count(DISTINCT origin) FROM newest) AS origins_with_data,
        (SELECT count(*) FROM origins WHERE is_active) AS total_origins
)
SELECT *, round(1000 * origins_with_data / nullif(total_origins, 0)) / 10 AS coverage_pct
FROM counts
