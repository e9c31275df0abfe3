SELECT 'null_keys' AS check_name, count(*)::DOUBLE AS value, if(value = 0, 'PASS', 'FAIL') AS status
FROM cwv_monthly
WHERE origin IS NULL OR yyyymm IS NULL
UNION ALL
SELECT 'null_devices', count(*), 'INFO' FROM cwv_monthly WHERE device IS NULL
