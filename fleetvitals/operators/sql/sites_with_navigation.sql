SELECT origin FROM cwv_monthly WHERE nav_navigate IS NOT NULL ORDER BY origin LIMIT 10
