a_layouts AS (
    SELECT * FROM sheet_layouts WHERE sheet_role IN ('approved', 'excluded')
),
a_checks AS (
    SELECT l.release_id, coalesce(h.cell_a = 'HCPCS Code', false) AS ok
    FROM a_layouts l
    LEFT JOIN asc_sheet_rows h
      ON h.release_id = l.release_id AND h.sheet_name = l.sheet_name AND h.sheet_row = l.header_row + 1
),
a_accepted AS (
    SELECT r.* FROM list_releases r
    WHERE r.list_kind = 'asc'
      AND r.release_id IN (SELECT release_id FROM a_checks GROUP BY release_id HAVING bool_and(ok))
),
a_rows AS (
    SELECT * FROM (
        SELECT release_id, publisher_id, published_on, release_month, sheet_role, sheet_name, sheet_row,
               CASE WHEN code_cell IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE code_cell END AS code,
               CASE WHEN desc_cell IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null') THEN NULL ELSE desc_cell END AS description
        FROM (
            SELECT a.release_id, a.publisher_id, a.published_on, a.release_month, l.sheet_role, d.sheet_name,
                   d.sheet_row,
                   CASE trim(split_part(l.use_columns, ',', 1)) WHEN 'A' THEN d.cell_a WHEN 'B' THEN d.cell_b
                        WHEN 'C' THEN d.cell_c END AS code_cell,
                   CASE trim(split_part(l.use_columns, ',', 2)) WHEN 'A' THEN d.cell_a WHEN 'B' THEN d.cell_b
                        WHEN 'C' THEN d.cell_c END AS desc_cell
            FROM asc_sheet_rows d
            JOIN a_layouts l ON l.release_id = d.release_id AND l.sheet_name = d.sheet_name
            JOIN a_accepted a ON a.release_id = d.release_id
            WHERE d.sheet_row > l.header_row + 1
              AND (l.row_cap IS NULL OR d.sheet_row <= l.header_row + 1 + l.row_cap)
        ) c
    ) x
    WHERE code IS NOT NULL OR description IS NOT NULL
),
asc_list AS (
    SELECT DISTINCT release_id, publisher_id,
           CASE WHEN length(t) IN (3, 4) THEN lpad(t, 5, '0') ELSE t END AS hcpcs_code,
           description AS hcpcs_description,
           CASE WHEN sheet_role = 'excluded' THEN 'Y' ELSE 'N' END AS hcpcs_asc_excluded,
           CASE WHEN sheet_role = 'excluded' THEN published_on END AS hcpcs_asc_excluded_dt,
           'Y' AS hcpcs_group,
           make_date(year(published_on), 1, 1) AS hcpcs_group_begin_dt,
           make_date(year(published_on), 12, 31) AS hcpcs_group_end_dt,
           published_on AS added_to_file_date,
           published_on AS last_edit_date,
           CASE WHEN sheet_role = 'excluded' THEN 'Raw asc data excluded for 2020 payment from CMS'
                ELSE 'Raw asc data from CMS' END AS user_id
    FROM (SELECT *, regexp_replace(code, '^([0-9]+)\.0$', '\1') AS t FROM a_rows) y
)