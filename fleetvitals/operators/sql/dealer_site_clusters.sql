WITH RECURSIVE sites AS (
    SELECT
        origin, dealer_name, state,
        rtrim(regexp_replace(regexp_replace(
            translate(trim(origin, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '^https?://', ''), '^www\.', ''), '/') AS host
    FROM origins
),
links AS (
    SELECT a.origin AS one, b.origin AS other
    FROM sites AS a JOIN sites AS b USING (host)
    WHERE host <> ''
    UNION
    SELECT a.origin, b.origin
    FROM sites AS a JOIN sites AS b USING (dealer_name, state)
    WHERE dealer_name <> '' AND state <> ''
),
reachable (origin, other) AS (
    SELECT DISTINCT origin, origin FROM sites
    UNION
    SELECT reachable.origin, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT origin, min(other) AS cluster_origin, count(*) AS cluster_size FROM reachable GROUP BY origin
