-- The document of every person, loadable or not, and whether a full load reads it.
WITH credits AS (
    SELECT c.person_id, c.role, {'id': f.id, 'title': f.title, 'imdb_rating': f.rating} AS film
    FROM (SELECT DISTINCT * FROM person_film_work) c JOIN film_work f ON f.id = c.film_work_id
), filmographies AS (
    SELECT person_id,
        list(film ORDER BY film.id) FILTER (role = 'actor') AS acted,
        list(film ORDER BY film.id) FILTER (role = 'writer') AS wrote,
        list(film ORDER BY film.id) FILTER (role = 'director') AS directed,
        bool_or(film.title IS NULL OR isfinite(film.imdb_rating) IS NOT TRUE) AS bad_film,
        bool_or(role IS NULL OR role NOT IN ('actor', 'writer', 'director')) AS odd_role
    FROM credits GROUP BY person_id
)
SELECT id, full_name,
    coalesce(acted, []) AS actor_films, coalesce(wrote, []) AS writer_films, coalesce(directed, []) AS director_films,
    {
        'outcome': CASE WHEN full_name IS NULL OR bad_film THEN 'rejected' WHEN odd_role THEN 'refused' ELSE 'loaded' END,
        'read': modified IS NOT NULL, 'person': modified
    } AS state
FROM person LEFT JOIN filmographies ON person_id = id
