WITH credits AS ($edited_credits),
old AS (SELECT * EXCLUDE (rewritten) FROM ($polled_movies)),
new AS ($with_edited_tables, person_film_work AS (FROM credits) FROM ($movies))
SELECT id, CASE WHEN old.id IS NULL THEN 'missing' WHEN new.id IS NULL THEN 'orphan' ELSE 'stale' END AS problem,
    list_filter([
        if(old.actors <> new.actors, 'actors', NULL),
        if(old.actors_names <> new.actors_names, 'actors_names', NULL),
        if(old.description IS DISTINCT FROM new.description, 'description', NULL),
        if(old.directors <> new.directors, 'directors', NULL),
        if(old.directors_names <> new.directors_names, 'directors_names', NULL),
        if(old.genres <> new.genres, 'genres', NULL),
        if(old.imdb_rating <> new.imdb_rating, 'imdb_rating', NULL),
        if(old.title <> new.title, 'title', NULL),
        if(old.writers <> new.writers, 'writers', NULL),
        if(old.writers_names <> new.writers_names, 'writers_names', NULL)
    ], lambda name: name IS NOT NULL AND old.id = new.id) AS fields
FROM old FULL JOIN new USING (id) WHERE problem <> 'stale' OR len(fields) > 0
