SELECT DISTINCT publisher_id, hcpcs_code, clndr_hcpcs_yr_num, short_description, asc_grp FROM quarterly_list
