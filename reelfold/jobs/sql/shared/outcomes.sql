-- Every document's outcome, and the newest modified time that it depends on in each source table.
SELECT 'movies' AS entity, id, title AS label, unnest(state) FROM ($unchecked_movies)
UNION ALL BY NAME SELECT 'persons' AS entity, id, full_name AS label, unnest(state) FROM ($unchecked_persons)
UNION ALL BY NAME SELECT 'genres' AS entity, id, name AS label, unnest(state) FROM ($unchecked_genres)
