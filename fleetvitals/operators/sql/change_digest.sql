WITH measured AS (
    SELECT
        origin, device, yyyymm // 100 * 12 + yyyymm % 100 AS step, m.*,
        if(metric = 'cls', printf('%.3f', p75), printf('%,.0fms', p75)) AS shown
    FROM cwv_monthly, (
        VALUES ('lcp', p75_lcp, 2500, 4000, 0), ('inp', p75_inp, 200, 500, 0),
            ('cls', p75_cls, 0.1, 0.25, 3)
    ) AS m (metric, p75, good, poor, places)
),
later AS (FROM measured WHERE step = (SELECT max(step) FROM measured)),
earlier AS (FROM measured WHERE step = (SELECT max(step) - 1 FROM measured)),
moves AS (
    SELECT
        metric || '_' || kind AS category,
        format('{} ({}): {} → {}', regexp_replace(origin, '^https?://', ''), device,
            earlier.shown, later.shown) AS example,
        row_number() OVER (
            PARTITION BY metric, kind
            ORDER BY
                round(abs(round(later.p75 * 1e4) - round(earlier.p75 * 1e4)) / 10 ** (4 - places)) DESC,
                origin, device, earlier.p75, later.p75
        ) AS place
    FROM later
    JOIN earlier USING (origin, device, metric, good, poor, places)
    JOIN (VALUES ('regression'), ('improvement'), ('increase')) AS kinds (kind) ON CASE kind
        WHEN 'regression' THEN earlier.p75 <= good AND later.p75 > poor
        WHEN 'improvement' THEN earlier.p75 > poor AND later.p75 <= good
        ELSE later.p75 > earlier.p75
    END
    QUALIFY kind <> 'increase' OR place <= 10
)
SELECT
    category,
    count(place) AS n,
    coalesce(string_agg(example, ', ' ORDER BY place)
        FILTER (place <= if(category = 'lcp_increase', 5, 3)), '') AS examples,
    CASE
        WHEN NOT EXISTS (FROM earlier) THEN 'no_previous_month'
        WHEN count(place) = 0 THEN 'no_changes'
        ELSE 'changes'
    END AS status
FROM unnest([
    'lcp_regression', 'inp_regression', 'cls_regression', 'lcp_increase',
    'lcp_improvement', 'inp_improvement', 'cls_improvement'
]) AS categories (category)
LEFT JOIN moves USING (category)
GROUP BY category
