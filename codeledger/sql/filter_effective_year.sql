SELECT * FROM quarterly_list WHERE CAST(clndr_hcpcs_yr_num AS INTEGER) = 2026
