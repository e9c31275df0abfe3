WITH jobs AS (
    SELECT DISTINCT
        job_id,
        make_timestamp(epoch_us(creation_time))::DATE AS day,
        coalesce(total_bytes_processed, 0) AS bytes
    FROM query_jobs
),
running AS (
    SELECT *, sum(bytes) OVER (PARTITION BY last_day(day) ORDER BY day) AS so_far FROM jobs
)
SELECT
    year(day) * 100 + month(day) AS yyyymm,
    count(*) AS jobs,
    sum(bytes) / 2 ** 40 AS tb_scanned,
    6.25 * greatest(tb_scanned - 1, 0) AS cost_usd,
    min(day) FILTER (so_far > 2 ** 40) AS allowance_spent_on
FROM running
GROUP BY 1
