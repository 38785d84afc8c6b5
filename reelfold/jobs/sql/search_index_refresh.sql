WITH loaded AS ($polled_movies), texts AS (SELECT id, field, element_id, value AS text FROM ($values_of_loaded) WHERE analysed)
$postings
