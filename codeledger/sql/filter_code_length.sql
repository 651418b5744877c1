SELECT * FROM quarterly_list WHERE length(hcpcs_code) = 5
