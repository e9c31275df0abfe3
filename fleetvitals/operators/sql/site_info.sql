SELECT DISTINCT ON (origin) origin, yyyymm, dealer_name, oem_brand, state, platform_version
FROM cwv_monthly
ORDER BY origin, yyyymm DESC, dealer_name, oem_brand, state, platform_version
