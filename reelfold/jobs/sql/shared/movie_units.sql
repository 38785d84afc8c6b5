SELECT id, field, element_id, value AS text FROM ($movie_values) WHERE analysed
