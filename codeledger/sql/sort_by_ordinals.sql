SELECT * FROM dim_feed ORDER BY hcpcs_description NULLS LAST, hcpcs_code NULLS LAST
