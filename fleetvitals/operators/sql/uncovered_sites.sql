WITH sites AS (
    SELECT
        origin,
        (SELECT max(yyyymm) FROM cwv_monthly) AS newest,
        array(SELECT yyyymm FROM cwv_monthly AS f WHERE f.origin = o.origin) AS stored,
        array(SELECT yyyymm FROM device_summary AS d WHERE d.origin = o.origin) AS published
    FROM (SELECT DISTINCT origin FROM origins WHERE is_active) AS o
)
SELECT
    origin,
    list_max(stored) AS last_stored_month,
    list_max(published) AS last_source_month,
    CASE
        WHEN list_contains(published, newest) THEN 'not_extracted'
        WHEN list_min(stored || published) < newest THEN 'lapsed'
        WHEN last_source_month > newest THEN 'upcoming'
        ELSE 'never_seen'
    END AS reason
FROM sites
WHERE list_contains(stored, newest) IS NOT TRUE
