WITH listed AS (
    SELECT *, unnest(string_split(oem_brand, ',')) AS element
    FROM (FROM cwv_monthly QUALIFY yyyymm = max(yyyymm) OVER ())
    WHERE device IN ('phone', 'desktop', 'tablet') AND oem_brand <> ''
)
SELECT
    regexp_replace(element, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS brand,
    count(*) AS row_count,
    round(1000 * count(*) FILTER (p75_lcp <= 2500) / row_count) / 10 AS lcp_good_pct,
    round(1000 * count(*) FILTER (p75_inp <= 200) / row_count) / 10 AS inp_good_pct,
    round(1000 * count(*) FILTER (p75_cls <= 0.1) / row_count) / 10 AS cls_good_pct
FROM listed
GROUP BY 1
HAVING row_count >= 10
ORDER BY lcp_good_pct, brand
