SELECT layout_id, col_position, column_letter FROM layout_letters
