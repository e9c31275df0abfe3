WITH hosts AS (
    SELECT
        origin,
        rtrim(regexp_replace(regexp_replace(
            translate(trim(origin, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '^https?://', ''), '^www\.', ''), '/') AS host
    FROM (SELECT origin FROM origins UNION SELECT origin FROM device_summary)
),
unmatched AS (
    FROM (SELECT origin FROM origins WHERE is_active EXCEPT SELECT origin FROM device_summary)
    JOIN hosts USING (origin)
),
published AS (
    SELECT origin, host, count(DISTINCT yyyymm) AS months, max(yyyymm) AS last_month
    FROM device_summary
    JOIN hosts USING (origin)
    GROUP BY ALL
)
SELECT
    unmatched.origin, published.origin AS source_origin, months, last_month,
    published.origin IN (SELECT origin FROM origins) AS already_registered
FROM unmatched
JOIN published USING (host)
WHERE host <> ''
