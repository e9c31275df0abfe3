WITH binned AS (
    SELECT
        yyyymm, yyyymm // 100 * 12 + yyyymm % 100 AS step, device, metric,
        if(value IS NULL, NULL, least(greatest(ceil(round(value * 10000) / width), 0), 100)) AS bin
    FROM device_summary, LATERAL (
        VALUES ('lcp', p75_lcp::DOUBLE, 1250000), ('inp', p75_inp, 100000), ('cls', p75_cls, 50),
            ('fcp', p75_fcp, 900000), ('ttfb', p75_ttfb, 400000)
    ) AS measured(metric, value, width)
    WHERE device IN ('phone', 'desktop', 'tablet')
),
histogram AS (
    SELECT yyyymm, step, device, metric, bin, count(*) AS n FROM binned GROUP BY ALL
),
shares AS (
    SELECT
        yyyymm, step, device, metric, edge,
        sum(n)::BIGINT AS row_count,
        round(1000 * sum(if(bin IS NULL, n, 0)) / row_count) AS missing_tenths,
        sum(if(bin <= edge, n, 0)) / sum(n) FILTER (bin IS NOT NULL) AS up_to_edge
    FROM (SELECT *, unnest(range(101)) AS edge FROM histogram)
    GROUP BY yyyymm, step, device, metric, edge
),
releases AS (
    SELECT DISTINCT yyyymm // 100 * 12 + yyyymm % 100 AS step FROM device_summary
),
judged_months AS (
    SELECT step, unnest(range(step + 1, next_step + 1)) AS judged
    FROM (SELECT step, lead(step) OVER (ORDER BY step) AS next_step FROM releases)
),
moves AS (
    SELECT
        (judged - 1) // 12 * 100 + (judged - 1) % 12 + 1 AS yyyymm, device, metric,
        coalesce(now.row_count, 0) AS row_count,
        round(1000 * (coalesce(now.row_count, 0) - was.row_count) / was.row_count) / 10
            AS row_change_pct,
        now.missing_tenths / 10 AS missing_pct,
        (now.missing_tenths - was.missing_tenths) / 10 AS missing_change_pp,
        max(abs(now.up_to_edge - was.up_to_edge)) * 100 AS shift_pp
    FROM (SELECT *, step AS judged FROM shares WHERE step > (SELECT min(step) FROM releases)) AS now
    FULL JOIN (FROM shares JOIN judged_months USING (step)) AS was
        USING (judged, device, metric, edge)
    GROUP BY ALL
)
SELECT
    *,
    if(
        row_change_pct IS NULL OR abs(row_change_pct) > 20 OR abs(missing_change_pp) > 5
            OR shift_pp > 10,
        'WARN',
        'PASS'
    ) AS status
FROM moves
