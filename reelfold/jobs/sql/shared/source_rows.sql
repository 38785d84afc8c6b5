SELECT 'film_work' AS source_table, id, title AS name, description, rating, modified FROM film_work
UNION ALL SELECT 'person', id, full_name, NULL, NULL, modified FROM person
UNION ALL SELECT 'genre', id, name, description, NULL, modified FROM genre
