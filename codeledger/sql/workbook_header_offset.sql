SELECT l.release_id, l.sheet_name, ll.col_position, ll.column_letter, c.cell_value AS header_text
FROM sheet_layouts l
JOIN layout_letters ll USING (layout_id)
LEFT JOIN sheet_cells c
  ON c.release_id = l.release_id AND c.column_letter = ll.column_letter AND c.sheet_row = l.header_row + 1
 AND ((l.sheet_role = 'quarterly' AND c.kind = 'quarterly')
      OR (l.sheet_role <> 'quarterly' AND c.kind = 'asc' AND c.sheet_name = l.sheet_name))
