SELECT publisher_id, hcpcs_code, hcpcs_description, hcpcs_group, hcpcs_group_begin_dt, hcpcs_group_end_dt,
       added_to_file_date, last_edit_date, user_id, bool_or(m) AS in_main, bool_or(NOT m) AS in_mirror
FROM (SELECT *, true AS m FROM code_dim_main UNION ALL SELECT *, false AS m FROM code_dim_mirror) x
GROUP BY ALL
