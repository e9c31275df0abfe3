WITH texts AS (
    SELECT
        file_id, line_no,
        regexp_replace(if(line_no = 1, regexp_replace(line, '^\x{FEFF}', ''), line), '\r$', '') AS text
    FROM registry_files
),
split AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(',' || text, '(,("([^"]|"")*"|[^",]*))+') THEN [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^",]*)', 1)
        ] END AS fields
    FROM texts
),
judged AS (
    SELECT
        body.file_id, body.line_no, header.fields AS names,
        CASE
            WHEN list_contains(header.fields, 'origin') IS NOT TRUE THEN 'bad_header'
            WHEN len(body.fields) <= len(header.fields) THEN 'ok'
            ELSE 'malformed'
        END AS status,
        if(status = 'ok', body.fields, NULL) AS kept
    FROM split AS body
    LEFT JOIN split AS header ON header.file_id = body.file_id AND header.line_no = 1
    WHERE body.line_no <> 1 AND body.text <> ''
)
SELECT
    file_id, line_no, status,
    nullif(kept[list_position(names, 'origin')], '') AS origin,
    nullif(kept[list_position(names, 'dealer_name')], '') AS dealer_name,
    nullif(kept[list_position(names, 'dealer_group')], '') AS dealer_group,
    nullif(kept[list_position(names, 'oem_brand')], '') AS oem_brand,
    nullif(kept[list_position(names, 'region')], '') AS region,
    nullif(kept[list_position(names, 'state')], '') AS state,
    nullif(kept[list_position(names, 'platform_version')], '') AS platform_version,
    nullif(kept[list_position(names, 'is_active')], '') AS is_active,
    nullif(kept[list_position(names, 'tags')], '') AS tags
FROM judged
