WITH seen AS (
    SELECT origin, yyyymm // 100 * 12 + yyyymm % 100 - 1 AS step, count(*) AS n
    FROM cwv_monthly
    GROUP BY ALL
),
presence AS (
    SELECT
        step, now.n, earlier.n IS NOT NULL AS was_there,
        step = min(step) OVER (PARTITION BY origin) AS is_first
    FROM seen AS now
    FULL JOIN (SELECT * REPLACE (step + 1 AS step) FROM seen) AS earlier USING (origin, step)
)
SELECT
    step // 12 * 100 + step % 12 + 1 AS yyyymm,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    count(n) AS origins,
    count(n) = 0 AS is_gap,
    count(n) FILTER (is_first) AS new_origins,
    count(n) FILTER (NOT is_first AND NOT was_there) AS returned_origins,
    count(*) FILTER (was_there AND n IS NULL) AS lost_origins
FROM (SELECT unnest(generate_series(min(step), max(step))) AS step FROM seen)
LEFT JOIN presence USING (step)
GROUP BY step
ORDER BY step
