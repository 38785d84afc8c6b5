WITH documents AS (SELECT * FROM ($unchecked_movies) WHERE state.read), people AS (
    SELECT id, list_name, unnest(people) AS item, generate_subscripts(people, 1) - 1 AS place
    FROM (UNPIVOT (SELECT id, actors, writers, directors FROM documents)
        ON actors, writers, directors INTO NAME list_name VALUE people)
), listed_genres AS (
    SELECT id, unnest(genres) AS item, generate_subscripts(genres, 1) - 1 AS place FROM documents
)
SELECT id, 'title' AS path, 'missing' AS code FROM documents WHERE title IS NULL
UNION SELECT id, 'imdb_rating', if(imdb_rating IS NULL, 'missing', 'not_finite')
    FROM documents WHERE isfinite(imdb_rating) IS NOT TRUE
UNION SELECT id, concat('genres.', place, '.name'), 'missing' FROM listed_genres WHERE item.name IS NULL
UNION SELECT id, concat(list_name, '.', place, '.id'), 'missing' FROM people WHERE item.id IS NULL
UNION SELECT id, concat(list_name, '.', place, '.full_name'), 'missing' FROM people WHERE item.full_name IS NULL
UNION SELECT id, list_name || '_names.0', 'missing' FROM people WHERE item.full_name IS NULL AND list_name <> 'directors'
