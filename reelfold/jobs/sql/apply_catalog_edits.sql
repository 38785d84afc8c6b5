$edited_rows
