WITH src AS (
    SELECT * FROM code_dim_main
    WHERE publisher_id IS NOT NULL AND hcpcs_code IS NOT NULL AND hcpcs_description IS NOT NULL
      AND hcpcs_group_begin_dt IS NOT NULL AND added_to_file_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY publisher_id, hcpcs_code, hcpcs_description, hcpcs_group_begin_dt, added_to_file_date
        ORDER BY last_edit_date DESC NULLS LAST, user_id DESC NULLS LAST) = 1
)
SELECT t.publisher_id, t.hcpcs_code, t.hcpcs_description,
       CASE WHEN s.hcpcs_code IS NOT NULL THEN s.hcpcs_group ELSE t.hcpcs_group END AS hcpcs_group,
       t.hcpcs_group_begin_dt,
       CASE WHEN s.hcpcs_code IS NOT NULL THEN s.hcpcs_group_end_dt ELSE t.hcpcs_group_end_dt END AS hcpcs_group_end_dt,
       t.added_to_file_date,
       CASE WHEN s.hcpcs_code IS NOT NULL THEN s.last_edit_date ELSE t.last_edit_date END AS last_edit_date,
       CASE WHEN s.hcpcs_code IS NOT NULL THEN s.user_id ELSE t.user_id END AS user_id
FROM code_dim_mirror t
LEFT JOIN src s
  ON s.publisher_id = t.publisher_id AND s.hcpcs_code = t.hcpcs_code AND s.hcpcs_description = t.hcpcs_description
 AND s.hcpcs_group_begin_dt = t.hcpcs_group_begin_dt AND s.added_to_file_date = t.added_to_file_date
UNION ALL
SELECT * FROM src s
WHERE NOT EXISTS (
    SELECT 1 FROM code_dim_mirror t
    WHERE s.publisher_id = t.publisher_id AND s.hcpcs_code = t.hcpcs_code AND s.hcpcs_description = t.hcpcs_description
      AND s.hcpcs_group_begin_dt = t.hcpcs_group_begin_dt AND s.added_to_file_date = t.added_to_file_date)
UNION ALL
SELECT * FROM code_dim_main
WHERE publisher_id IS NULL OR hcpcs_code IS NULL OR hcpcs_description IS NULL
   OR hcpcs_group_begin_dt IS NULL OR added_to_file_date IS NULL
