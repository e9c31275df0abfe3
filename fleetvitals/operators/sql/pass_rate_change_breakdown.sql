WITH series AS (
    SELECT
        origin, device, yyyymm // 100 * 12 + yyyymm % 100 - 1 AS step, count(*) AS n,
        count(*) FILTER (p75_lcp <= 2500 AND p75_inp <= 200 AND p75_cls <= 0.1) AS passing
    FROM cwv_monthly
    GROUP BY ALL
),
paired AS (
    SELECT
        coalesce(b.step, a.step + 1) AS step,
        CASE WHEN a.n IS NULL THEN 'joined' WHEN b.n IS NULL THEN 'left' ELSE 'stayed' END AS cohort,
        a.n AS a_rows, a.passing AS a_pass, b.n AS b_rows, b.passing AS b_pass
    FROM series AS a
    FULL JOIN series AS b
        ON a.origin = b.origin AND a.device IS NOT DISTINCT FROM b.device AND a.step + 1 = b.step
),
cohorts AS (
    SELECT
        step // 12 * 100 + step % 12 + 1 AS yyyymm,
        cohort,
        coalesce(sum(a_rows), 0)::BIGINT AS prev_rows,
        coalesce(sum(a_pass), 0)::BIGINT AS prev_pass,
        coalesce(sum(b_rows), 0)::BIGINT AS current_rows,
        coalesce(sum(b_pass), 0)::BIGINT AS current_pass
    FROM (
        SELECT step, unnest(['stayed', 'joined', 'left']) AS cohort
        FROM (SELECT step FROM series INTERSECT SELECT step + 1 FROM series)
    )
    LEFT JOIN paired USING (step, cohort)
    GROUP BY ALL
)
SELECT
    *,
    100 * (current_pass / sum(current_rows) OVER w - prev_pass / sum(prev_rows) OVER w)
        AS contribution_pp
FROM cohorts
WINDOW w AS (PARTITION BY yyyymm)
