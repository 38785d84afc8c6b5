SELECT id, 'title' AS field, '' AS element_id, title AS text FROM film_work
UNION ALL SELECT id, 'description', '', description FROM film_work
