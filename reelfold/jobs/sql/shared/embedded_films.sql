-- One row per role and film in the table loaded_persons.
SELECT id, replace(list_name, '_films', '') AS role, unnest(films) AS film
FROM (UNPIVOT (SELECT id, actor_films, writer_films, director_films FROM loaded_persons)
    ON actor_films, writer_films, director_films INTO NAME list_name VALUE films)
