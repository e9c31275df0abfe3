SELECT
    CASE grouping(workload, panel) WHEN 0 THEN 'panel' WHEN 1 THEN 'workload' ELSE 'total' END AS level,
    workload,
    panel,
    count(*) AS jobs,
    coalesce(sum(total_bytes_processed), 0) / 2 ** 40 AS tb_scanned,
    6.25 * tb_scanned AS cost_usd
FROM (SELECT DISTINCT * FROM query_jobs)
GROUP BY ROLLUP (workload, panel)
