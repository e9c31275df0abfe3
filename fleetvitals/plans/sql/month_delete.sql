SELECT
    yyyymm,
    count(*) AS rows_before,
    count(*) FILTER (stays) AS rows_after,
    count(DISTINCT origin) FILTER (stays) AS origins_after
FROM (SELECT yyyymm, origin, yyyymm < max(yyyymm) OVER () AS stays FROM cwv_monthly)
GROUP BY ALL
