SELECT a.release_id, r.role AS sheet_role,
       CASE WHEN r.role = 'excluded' THEN 'Y' ELSE 'N' END AS hcpcs_asc_excluded,
       CASE WHEN r.role = 'excluded' THEN a.published_on END AS hcpcs_asc_excluded_dt,
       'Y' AS hcpcs_group,
       make_date(year(a.published_on), 1, 1) AS hcpcs_group_begin_dt,
       make_date(year(a.published_on), 12, 31) AS hcpcs_group_end_dt,
       a.published_on AS added_to_file_date, a.published_on AS last_edit_date,
       CASE WHEN r.role = 'excluded' THEN 'Raw asc data excluded for 2020 payment from CMS'
            ELSE 'Raw asc data from CMS' END AS user_id
FROM a_accepted a CROSS JOIN (VALUES ('approved'), ('excluded')) r(role)
