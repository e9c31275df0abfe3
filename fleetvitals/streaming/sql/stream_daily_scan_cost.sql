SELECT
    make_timestamp(epoch_us(creation_time))::DATE AS day,
    workload,
    count(*) AS jobs,
    coalesce(sum(total_bytes_processed), 0) / 2 ** 40 AS tb_scanned,
    6.25 * tb_scanned AS cost_usd
FROM (SELECT DISTINCT * FROM query_jobs)
GROUP BY 1, 2
