SELECT l.release_id, l.sheet_name, l.row_cap,
       count(d.sheet_row) FILTER (WHERE d.sheet_row > l.header_row + 1
             AND (l.row_cap IS NULL OR d.sheet_row <= l.header_row + 1 + l.row_cap)) AS rows_in_cap,
       count(d.sheet_row) FILTER (WHERE l.row_cap IS NOT NULL AND d.sheet_row > l.header_row + 1 + l.row_cap)
           AS rows_below_cap
FROM sheet_layouts l
LEFT JOIN (SELECT release_id, NULL AS sheet_name, sheet_row, 'q' AS k FROM anweb_sheet_rows
           UNION ALL SELECT release_id, sheet_name, sheet_row, 'a' FROM asc_sheet_rows) d
  ON d.release_id = l.release_id
 AND ((l.sheet_role = 'quarterly' AND d.k = 'q') OR (l.sheet_role <> 'quarterly' AND d.k = 'a' AND d.sheet_name = l.sheet_name))
GROUP BY ALL
