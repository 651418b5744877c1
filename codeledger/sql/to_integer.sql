SELECT DISTINCT clndr_hcpcs_yr_num, CAST(trim(clndr_hcpcs_yr_num) AS INTEGER) AS year_int FROM quarterly_list
