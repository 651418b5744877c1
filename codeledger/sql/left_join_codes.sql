SELECT g.release_id, g.publisher_id, g.hcpcs_code, g.clndr_hcpcs_yr_num, g.asc_grp, g.asc_dt, g.term_dt,
       a.release_id AS asc_release_id, a.hcpcs_asc_excluded, a.hcpcs_asc_excluded_dt, a.last_edit_date
FROM quarterly_list g
LEFT JOIN current_asc a ON a.publisher_id = g.publisher_id AND a.hcpcs_code = g.hcpcs_code
