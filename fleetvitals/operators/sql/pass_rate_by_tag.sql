WITH tagged AS (
    SELECT DISTINCT origin, trim(unnest(string_split(tags, ',')), ' ') AS tag
    FROM origins
    WHERE is_active
)
SELECT
    tag, yyyymm,
    count(*) AS row_count,
    count(DISTINCT origin) AS sites,
    round(1000 * count(*) FILTER (p75_lcp <= 2500 AND p75_inp <= 200 AND p75_cls <= 0.1)
        / count(*)) / 10 AS cwv_pass_pct
FROM cwv_monthly
JOIN tagged USING (origin)
WHERE device IN ('phone', 'desktop', 'tablet') AND tag <> ''
GROUP BY ALL
