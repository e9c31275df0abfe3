WITH winners AS (
    SELECT
        rtrim(origin, '/') AS origin,
        coalesce(COLUMNS('dealer_name|dealer_group|oem_brand|region|state|platform_version'), '')
            AS "\0",
        coalesce(lower(trim(is_active, ' ')) NOT IN ('false', 'no', '0'), true) AS is_active,
        coalesce(tags, '') AS tags,
        sent_at AS added_at,
        sent_at AS updated_at
    FROM registry_additions AS listed
    WHERE rtrim(listed.origin, '/') <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY rtrim(listed.origin, '/') ORDER BY sent_at DESC, batch_id DESC, line_no
    )
),
merged AS (
    FROM origins ANTI JOIN winners USING (origin)
    UNION ALL
    SELECT winners.* REPLACE (origins.added_at AS added_at) FROM winners JOIN origins USING (origin)
    UNION ALL
    FROM winners ANTI JOIN origins USING (origin)
)
SELECT * REPLACE (
    make_timestamp(epoch_us(added_at)) AS added_at, make_timestamp(epoch_us(updated_at)) AS updated_at
)
FROM merged
