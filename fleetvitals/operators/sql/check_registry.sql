SELECT 'registry_rows' AS check_name, count(*)::DOUBLE AS value, if(value > 0, 'PASS', 'FAIL') AS status
FROM origins
UNION ALL
SELECT 'active_rows', count(*), 'INFO' FROM origins WHERE is_active
