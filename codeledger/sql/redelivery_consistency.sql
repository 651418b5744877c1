WITH content AS (
    SELECT release_id, list_sort(list(DISTINCT j)) AS rows FROM (
        SELECT release_id, to_json(struct_pack(publisher_id, hcpcs_code, clndr_hcpcs_yr_num, long_description,
            short_description, price1, price2, price3, price4, mult_pi, cim1, cim2, cim3, mcm1, mcm2, mcm3, statute,
            labcert1, labcert2, labcert3, labcert4, labcert5, labcert6, labcert7, labcert8, xref1, xref2, xref3,
            xref4, xref5, cov, asc_grp, asc_dt, opps, opps_pi, opps_dt, procnote, betos, tos1, tos2, tos3, tos4,
            tos5, anest_bu, add_dt, act_eff_dt, term_dt, action_cd))::VARCHAR AS j FROM quarterly_list
        UNION ALL
        SELECT release_id, to_json(struct_pack(publisher_id, hcpcs_code, hcpcs_description, hcpcs_asc_excluded,
            hcpcs_asc_excluded_dt, hcpcs_group, hcpcs_group_begin_dt, hcpcs_group_end_dt, added_to_file_date,
            last_edit_date, user_id))::VARCHAR FROM asc_list
    ) x GROUP BY release_id
)
SELECT r.file_path, CAST(count(*) AS INTEGER) AS n_deliveries,
       count(DISTINCT coalesce(c.rows, [])::VARCHAR) = 1 AS same_content
FROM list_releases r LEFT JOIN content c USING (release_id)
WHERE r.file_path IN (SELECT file_path FROM list_releases GROUP BY ALL HAVING count(*) > 1)
GROUP BY r.file_path
