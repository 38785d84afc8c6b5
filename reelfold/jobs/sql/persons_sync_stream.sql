$with_edited_tables SELECT * FROM ($persons)
