SELECT release_id, sheet_name, sheet_row, CAST(count(cell_value) AS INTEGER) AS nonnull_cells
FROM tokened GROUP BY ALL HAVING count(cell_value) > 0
