WITH files AS (
    SELECT
        file_id,
        regexp_replace(
            string_agg(regexp_replace(coalesce(line, ''), '\r\z', ''), chr(10) ORDER BY line_no),
            '\A\x{FEFF}',
            ''
        ) || chr(10) AS content,
        regexp_full_match(content, '(("([^"]|"")*"|[^",\n]*)[,\n])*') AS well_quoted
    FROM registry_files
    GROUP BY file_id
),
parsed AS (
    SELECT
        file_id, well_quoted,
        [
            [
                regexp_replace(field, '\A"|"?,\z', '', 'g')
                FOR field IN regexp_extract_all(record || ',', '("([^"]|"")*"|[^",]*),')
            ]
            FOR record IN regexp_extract_all(content, '("[^"]*"|[^"\n])+')
        ] AS entries
    FROM files
),
judged AS (
    SELECT
        file_id, entries[2:] AS body, list_position(entries[1], 'origin') AS origin_at,
        CASE
            WHEN NOT well_quoted THEN 'bad_quoting'
            WHEN origin_at IS NULL THEN 'no_origin'
            WHEN list_max([len(entry) FOR entry IN entries]) > len(entries[1]) THEN 'too_wide'
            ELSE 'loaded'
        END AS status
    FROM parsed
)
SELECT
    file_id, status, if(status = 'loaded', len(body), NULL) AS records,
    if(
        status = 'loaded',
        list_unique([nullif(rtrim(entry[origin_at], '/'), '') FOR entry IN body]),
        0
    )::BIGINT AS rows_added
FROM judged
