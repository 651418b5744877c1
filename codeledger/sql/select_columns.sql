SELECT publisher_id, hcpcs_code, clndr_hcpcs_yr_num, short_description AS hcpcs_description,
       asc_dt AS hcpcs_group_begin_dt, term_dt AS hcpcs_group_end_dt, add_dt AS added_to_file_date, act_eff_dt
FROM quarterly_list
