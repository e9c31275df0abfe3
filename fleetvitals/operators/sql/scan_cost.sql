SELECT sum(bytes) / 2 ** 40 AS tb_scanned, 6.25 * tb_scanned AS estimated_cost_usd
FROM (
    SELECT any_value(total_bytes_processed) AS bytes
    FROM query_jobs
    WHERE epoch_us(creation_time) > epoch_us(TIMESTAMP '2025-02-13')
    GROUP BY job_id
)
