WITH typical AS (
    SELECT
        if(workload = 'extract', 'extraction', 'page_load') AS kind,
        avg(total_bytes_processed) / 2 ** 40 AS tb
    FROM (SELECT DISTINCT * FROM query_jobs)
    WHERE total_bytes_processed > 0 AND workload IN ('extract', 'overview', 'offenders', 'drilldown')
    GROUP BY workload, panel
)
SELECT item, coalesce(sum(tb * runs), 0) AS tb_scanned, 6.25 * tb_scanned AS cost_usd
FROM (
    VALUES ('extraction', 'extraction', 1), ('backfill', 'extraction', 24),
        ('page_load', 'page_load', 1), ('dashboards_per_day', 'page_load', 50),
        ('dashboards_per_month', 'page_load', 1500),
        ('total_per_month', 'extraction', 1), ('total_per_month', 'page_load', 1500)
) AS budget (item, kind, runs)
LEFT JOIN typical USING (kind)
GROUP BY item
