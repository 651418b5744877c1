WITH r AS (SELECT * FROM q_rows),
checks AS (
    SELECT release_id, sheet_row, 'code_missing' AS rule_name, 'A' AS rule_column, hcpcs_code AS cell_value,
           hcpcs_code IS NULL OR length(regexp_replace(hcpcs_code, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 0 AS failed
    FROM r
    UNION ALL
    SELECT release_id, sheet_row, 'code_length', 'A', hcpcs_code,
           hcpcs_code IS NOT NULL AND length(regexp_replace(hcpcs_code, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) NOT IN (0, 5)
    FROM r
    UNION ALL
    SELECT release_id, sheet_row, 'bad_date', c.letter, c.v,
           c.v IS NOT NULL AND (NOT regexp_full_match(regexp_replace(c.v, '\.0$', ''), '[0-9]{8}')
                                OR try_strptime(regexp_replace(c.v, '\.0$', ''), '%Y%m%d') IS NULL)
    FROM r, LATERAL (VALUES ('AG', asc_dt), ('AJ', opps_dt), ('AS', add_dt), ('AT', act_eff_dt), ('AU', term_dt)) c(letter, v)
    UNION ALL
    SELECT release_id, sheet_row, 'bad_flag', 'AF', asc_grp, asc_grp IS NOT NULL AND asc_grp NOT IN ('YY', 'NN')
    FROM r
)
SELECT release_id, sheet_row, rule_name, rule_column, cell_value FROM checks WHERE failed
