WITH k AS (
    SELECT 'main' AS side, * FROM code_dim_main UNION ALL SELECT 'mirror' AS side, * FROM code_dim_mirror
),
per AS (
    SELECT publisher_id, hcpcs_code, hcpcs_description, hcpcs_group_begin_dt, added_to_file_date,
           count(*) FILTER (WHERE side = 'main') AS n_main,
           count(*) FILTER (WHERE side = 'mirror') AS n_mirror,
           list_sort(list_distinct(list(struct_pack(g := hcpcs_group, e := hcpcs_group_end_dt,
                     l := last_edit_date, u := user_id)::VARCHAR) FILTER (WHERE side = 'main'))) AS vm,
           list_sort(list_distinct(list(struct_pack(g := hcpcs_group, e := hcpcs_group_end_dt,
                     l := last_edit_date, u := user_id)::VARCHAR) FILTER (WHERE side = 'mirror'))) AS vr
    FROM k GROUP BY ALL
)
SELECT publisher_id, hcpcs_code, hcpcs_description, hcpcs_group_begin_dt, added_to_file_date,
       CAST(n_main AS INTEGER) AS n_main, CAST(n_mirror AS INTEGER) AS n_mirror,
       coalesce(vm, []) = coalesce(vr, []) AS same_values
FROM per
WHERE n_main <> n_mirror OR NOT (coalesce(vm, []) = coalesce(vr, []))
