SELECT
    line_no,
    rtrim(origin, '/') AS origin,
    coalesce(COLUMNS('dealer_name|dealer_group|oem_brand|region|state|platform_version'), '') AS "\0",
    coalesce(lower(trim(is_active, ' ')) NOT IN ('false', 'no', '0'), true) AS is_active,
    coalesce(tags, '') AS tags
FROM registry_export AS listed
WHERE rtrim(listed.origin, '/') <> ''
QUALIFY line_no = min(line_no) OVER (PARTITION BY rtrim(listed.origin, '/'))
