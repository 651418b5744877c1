q_layouts AS (
    SELECT * FROM sheet_layouts WHERE sheet_role = 'quarterly'
),
q_checks AS (
    SELECT l.release_id,
           coalesce(h.cell_a = 'HCPC' AND h.cell_ag = 'ASC_DT' AND h.cell_aj = 'OPPS_DT'
                    AND h.cell_as = 'ADD DT' AND h.cell_at = 'ACT EFF DT' AND h.cell_au = 'TERM DT', false) AS ok
    FROM q_layouts l
    LEFT JOIN anweb_sheet_rows h ON h.release_id = l.release_id AND h.sheet_row = l.header_row + 1
),
q_accepted AS (
    SELECT r.* FROM list_releases r
    WHERE r.list_kind = 'quarterly'
      AND r.release_id IN (SELECT release_id FROM q_checks GROUP BY release_id HAVING bool_and(ok))
),
q_rows AS (
    SELECT * FROM (
        SELECT a.release_id, a.publisher_id, a.published_on, a.release_month, d.sheet_row,
               CASE WHEN d.cell_a IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_a END AS hcpcs_code,
               CASE WHEN d.cell_d IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_d END AS long_description,
               CASE WHEN d.cell_e IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_e END AS short_description,
               CASE WHEN d.cell_f IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_f END AS price1,
               CASE WHEN d.cell_g IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_g END AS price2,
               CASE WHEN d.cell_h IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_h END AS price3,
               CASE WHEN d.cell_i IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_i END AS price4,
               CASE WHEN d.cell_j IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_j END AS mult_pi,
               CASE WHEN d.cell_k IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_k END AS cim1,
               CASE WHEN d.cell_l IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_l END AS cim2,
               CASE WHEN d.cell_m IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_m END AS cim3,
               CASE WHEN d.cell_n IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_n END AS mcm1,
               CASE WHEN d.cell_o IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_o END AS mcm2,
               CASE WHEN d.cell_p IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_p END AS mcm3,
               CASE WHEN d.cell_q IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_q END AS statute,
               CASE WHEN d.cell_r IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_r END AS labcert1,
               CASE WHEN d.cell_s IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_s END AS labcert2,
               CASE WHEN d.cell_t IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_t END AS labcert3,
               CASE WHEN d.cell_u IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_u END AS labcert4,
               CASE WHEN d.cell_v IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_v END AS labcert5,
               CASE WHEN d.cell_w IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_w END AS labcert6,
               CASE WHEN d.cell_x IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_x END AS labcert7,
               CASE WHEN d.cell_y IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_y END AS labcert8,
               CASE WHEN d.cell_z IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_z END AS xref1,
               CASE WHEN d.cell_aa IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_aa END AS xref2,
               CASE WHEN d.cell_ab IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_ab END AS xref3,
               CASE WHEN d.cell_ac IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_ac END AS xref4,
               CASE WHEN d.cell_ad IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_ad END AS xref5,
               CASE WHEN d.cell_ae IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_ae END AS cov,
               CASE WHEN d.cell_af IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_af END AS asc_grp,
               CASE WHEN d.cell_ag IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_ag END AS asc_dt,
               CASE WHEN d.cell_ah IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_ah END AS opps,
               CASE WHEN d.cell_ai IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_ai END AS opps_pi,
               CASE WHEN d.cell_aj IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_aj END AS opps_dt,
               CASE WHEN d.cell_ak IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_ak END AS procnote,
               CASE WHEN d.cell_al IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_al END AS betos,
               CASE WHEN d.cell_am IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_am END AS tos1,
               CASE WHEN d.cell_an IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_an END AS tos2,
               CASE WHEN d.cell_ao IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_ao END AS tos3,
               CASE WHEN d.cell_ap IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_ap END AS tos4,
               CASE WHEN d.cell_aq IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_aq END AS tos5,
               CASE WHEN d.cell_ar IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_ar END AS anest_bu,
               CASE WHEN d.cell_as IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_as END AS add_dt,
               CASE WHEN d.cell_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_at END AS act_eff_dt,
               CASE WHEN d.cell_au IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_au END AS term_dt,
               CASE WHEN d.cell_av IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', '0', '0.0') THEN NULL ELSE d.cell_av END AS action_cd
        FROM anweb_sheet_rows d
        JOIN q_layouts l ON l.release_id = d.release_id
        JOIN q_accepted a ON a.release_id = d.release_id
        WHERE d.sheet_row > l.header_row + 1
          AND (l.row_cap IS NULL OR d.sheet_row <= l.header_row + 1 + l.row_cap)
    ) x
    WHERE coalesce(hcpcs_code, long_description, short_description, price1, price2, price3, price4, mult_pi, cim1, cim2, cim3, mcm1, mcm2, mcm3, statute, labcert1, labcert2, labcert3, labcert4, labcert5, labcert6, labcert7, labcert8, xref1, xref2, xref3, xref4, xref5, cov, asc_grp, asc_dt, opps, opps_pi, opps_dt, procnote, betos, tos1, tos2, tos3, tos4, tos5, anest_bu, add_dt, act_eff_dt, term_dt, action_cd) IS NOT NULL
),
quarterly_list AS (
    SELECT DISTINCT release_id, publisher_id,
           regexp_replace(hcpcs_code, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS hcpcs_code,
           strftime(published_on, '%Y') AS clndr_hcpcs_yr_num,
           long_description,
           short_description,
           price1,
           price2,
           price3,
           price4,
           mult_pi,
           cim1,
           cim2,
           cim3,
           mcm1,
           mcm2,
           mcm3,
           statute,
           labcert1,
           labcert2,
           labcert3,
           labcert4,
           labcert5,
           labcert6,
           labcert7,
           labcert8,
           xref1,
           xref2,
           xref3,
           xref4,
           xref5,
           cov,
           asc_grp,
           CASE WHEN regexp_full_match(regexp_replace(asc_dt, '\.0$', ''), '[0-9]{8}') THEN try_strptime(regexp_replace(asc_dt, '\.0$', ''), '%Y%m%d')::DATE END AS asc_dt,
           opps,
           opps_pi,
           CASE WHEN regexp_full_match(regexp_replace(opps_dt, '\.0$', ''), '[0-9]{8}') THEN try_strptime(regexp_replace(opps_dt, '\.0$', ''), '%Y%m%d')::DATE END AS opps_dt,
           procnote,
           betos,
           tos1,
           tos2,
           tos3,
           tos4,
           tos5,
           anest_bu,
           CASE WHEN regexp_full_match(regexp_replace(add_dt, '\.0$', ''), '[0-9]{8}') THEN try_strptime(regexp_replace(add_dt, '\.0$', ''), '%Y%m%d')::DATE END AS add_dt,
           CASE WHEN regexp_full_match(regexp_replace(act_eff_dt, '\.0$', ''), '[0-9]{8}') THEN try_strptime(regexp_replace(act_eff_dt, '\.0$', ''), '%Y%m%d')::DATE END AS act_eff_dt,
           CASE WHEN regexp_full_match(regexp_replace(term_dt, '\.0$', ''), '[0-9]{8}') THEN try_strptime(regexp_replace(term_dt, '\.0$', ''), '%Y%m%d')::DATE END AS term_dt,
           action_cd
    FROM q_rows
)