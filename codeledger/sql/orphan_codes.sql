SELECT DISTINCT publisher_id, hcpcs_code, source FROM (
    SELECT publisher_id, hcpcs_code, 'quarterly' AS source FROM quarterly_list
    UNION ALL
    SELECT publisher_id, hcpcs_code, 'asc' AS source FROM asc_list
) c
WHERE hcpcs_code IS NOT NULL AND hcpcs_code NOT IN (SELECT hcpc FROM hcpcs_codes)
