WITH names(col_position, list_name) AS (
    SELECT CAST(i AS INTEGER), n FROM (SELECT unnest(range(1, 47)) AS i, unnest([
        'hcpcs_code', 'long_description', 'short_description', 'price1', 'price2', 'price3', 'price4', 'mult_pi',
        'cim1', 'cim2', 'cim3', 'mcm1', 'mcm2', 'mcm3', 'statute', 'labcert1', 'labcert2', 'labcert3', 'labcert4',
        'labcert5', 'labcert6', 'labcert7', 'labcert8', 'xref1', 'xref2', 'xref3', 'xref4', 'xref5', 'cov', 'asc_grp',
        'asc_dt', 'opps', 'opps_pi', 'opps_dt', 'procnote', 'betos', 'tos1', 'tos2', 'tos3', 'tos4', 'tos5',
        'anest_bu', 'add_dt', 'act_eff_dt', 'term_dt', 'action_cd']) AS n) x
)
SELECT l.release_id, ll.col_position, ll.column_letter, c.cell_value AS header_text,
       CASE WHEN count(*) OVER (PARTITION BY l.layout_id) = 46 THEN nm.list_name END AS list_name
FROM sheet_layouts l
JOIN layout_letters ll USING (layout_id)
LEFT JOIN names nm ON nm.col_position = ll.col_position
LEFT JOIN sheet_cells c
  ON c.release_id = l.release_id AND c.column_letter = ll.column_letter AND c.sheet_row = l.header_row + 1
 AND c.kind = 'quarterly'
WHERE l.sheet_role = 'quarterly'
