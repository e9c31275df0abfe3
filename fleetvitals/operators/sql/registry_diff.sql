WITH listed AS (
    SELECT * REPLACE (
        rtrim(origin, '/') AS origin,
        coalesce(lower(trim(is_active, ' ')) NOT IN ('false', 'no', '0'), true) AS is_active
    )
    FROM registry_export AS e
    WHERE rtrim(e.origin, '/') <> ''
    QUALIFY line_no = min(line_no) OVER (PARTITION BY rtrim(e.origin, '/'))
)
SELECT
    origin,
    'changed' AS change,
    concat_ws(
        ',',
        max('dealer_name') FILTER (coalesce(l.dealer_name, '') <> coalesce(s.dealer_name, '')),
        max('dealer_group') FILTER (coalesce(l.dealer_group, '') <> coalesce(s.dealer_group, '')),
        max('oem_brand') FILTER (coalesce(l.oem_brand, '') <> coalesce(s.oem_brand, '')),
        max('region') FILTER (coalesce(l.region, '') <> coalesce(s.region, '')),
        max('state') FILTER (coalesce(l.state, '') <> coalesce(s.state, '')),
        max('platform_version')
            FILTER (coalesce(l.platform_version, '') <> coalesce(s.platform_version, '')),
        max('is_active') FILTER (l.is_active IS DISTINCT FROM s.is_active),
        max('tags') FILTER (coalesce(l.tags, '') <> coalesce(s.tags, ''))
    ) AS changed_fields
FROM listed AS l
JOIN origins AS s USING (origin)
GROUP BY origin
HAVING changed_fields <> ''
UNION ALL
SELECT origin, 'added', '' FROM (SELECT origin FROM listed EXCEPT SELECT origin FROM origins)
UNION ALL
SELECT origin, 'removed', '' FROM (SELECT origin FROM origins EXCEPT SELECT origin FROM listed)
