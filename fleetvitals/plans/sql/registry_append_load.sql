SELECT * REPLACE (
    make_timestamp(epoch_us(added_at)) AS added_at, make_timestamp(epoch_us(updated_at)) AS updated_at
)
FROM origins
UNION ALL
SELECT
    rtrim(origin, '/'),
    coalesce(COLUMNS('dealer_name|dealer_group|oem_brand|region|state|platform_version'), ''),
    coalesce(lower(trim(is_active, ' ')) NOT IN ('false', 'no', '0'), true),
    coalesce(tags, ''),
    TIMESTAMP '2025-03-15',
    TIMESTAMP '2025-03-15'
FROM registry_additions
WHERE rtrim(origin, '/') <> ''
QUALIFY row_number() OVER (PARTITION BY batch_id, rtrim(origin, '/') ORDER BY line_no) = 1
