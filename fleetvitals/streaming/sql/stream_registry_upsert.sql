SELECT
    rtrim(origin, '/') AS origin,
    coalesce(COLUMNS('dealer_name|dealer_group|oem_brand|region|state|platform_version'), '') AS "\0",
    coalesce(lower(trim(is_active, ' ')) NOT IN ('false', 'no', '0'), true) AS is_active,
    coalesce(tags, '') AS tags,
    make_timestamp(epoch_us(min(sent_at) OVER site)) AS added_at,
    make_timestamp(epoch_us(sent_at)) AS updated_at
FROM registry_additions AS listed
WHERE rtrim(listed.origin, '/') <> ''
WINDOW site AS (PARTITION BY rtrim(listed.origin, '/'))
QUALIFY row_number() OVER (site ORDER BY sent_at DESC, batch_id DESC, line_no) = 1
