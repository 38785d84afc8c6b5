-- Every string in the loaded documents of all three types.
WITH loaded_persons AS ($persons), films AS ($embedded_films), loaded_genres AS ($genres)
SELECT 'movies' AS entity, * FROM ($movie_values)
UNION ALL SELECT 'persons', id, 'id', '', id, false FROM loaded_persons
UNION ALL SELECT 'persons', id, 'full_name', '', full_name, true FROM loaded_persons
UNION ALL SELECT 'persons', id, 'full_name.raw', '', full_name, false FROM loaded_persons
UNION ALL SELECT 'persons', id, 'films.' || role || '.id', film.id, film.id, false FROM films
UNION ALL SELECT 'persons', id, 'films.' || role || '.title', film.id, film.title, true FROM films
UNION ALL SELECT 'persons', id, 'films.' || role || '.title.raw', film.id, film.title, false FROM films
UNION ALL SELECT 'genres', id, 'id', '', id, false FROM loaded_genres
UNION ALL SELECT 'genres', id, 'name', '', name, false FROM loaded_genres
UNION ALL SELECT 'genres', id, 'description', '', description, true FROM loaded_genres
