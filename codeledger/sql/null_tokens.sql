SELECT release_id, sheet_name, sheet_row, column_letter, cell_value FROM tokened
