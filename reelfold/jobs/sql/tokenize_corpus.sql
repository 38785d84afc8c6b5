WITH texts AS ($film_texts) SELECT id, field, pos, token, is_stop FROM ($tokens)
