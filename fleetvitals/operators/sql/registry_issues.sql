WITH lines AS (
    SELECT line_no, origin AS raw, coalesce(rtrim(origin, '/'), '') AS stripped FROM registry_export
),
findings AS (
    SELECT 'blank' AS issue, line_no, line_no::VARCHAR AS shown FROM lines WHERE stripped = ''
    UNION ALL
    SELECT 'not_https', line_no, raw FROM lines WHERE stripped <> '' AND raw NOT LIKE 'https://%'
    UNION ALL
    SELECT 'duplicate', line_no, stripped FROM lines WHERE stripped <> ''
    QUALIFY line_no > min(line_no) OVER (PARTITION BY stripped)
)
SELECT
    issue,
    count(line_no) AS n,
    coalesce(array_to_string(list(shown ORDER BY line_no)[:5], ', '), '') AS examples
FROM unnest(['blank', 'not_https', 'duplicate']) AS issues (issue)
LEFT JOIN findings USING (issue)
GROUP BY issue
