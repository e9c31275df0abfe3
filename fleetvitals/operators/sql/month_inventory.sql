SELECT yyyymm, sum(n)::BIGINT AS row_count, count(*) AS origins
FROM (SELECT yyyymm, origin, count(*) AS n FROM cwv_monthly GROUP BY ALL)
GROUP BY ALL
