-- The document of every film, valid or not, and whether a full load reads it.
WITH people AS (
    SELECT DISTINCT c.film_work_id, c.role, p.id, p.full_name, p.modified
    FROM person_film_work c LEFT JOIN person p ON p.id = c.person_id
), lists AS (
    SELECT film_work_id, role,
        list({'id': id, 'full_name': full_name} ORDER BY id NULLS FIRST) AS people,
        list_sort(list_distinct(list(full_name))) AS names,
        bool_and(full_name IS NOT NULL) AS named
    FROM people GROUP BY ALL
), film_genres AS (
    SELECT film_work_id, list({'id': id, 'name': name} ORDER BY id) AS genres,
        bool_and(name IS NOT NULL) AS named, max(modified) AS modified
    FROM (SELECT DISTINCT * FROM genre_film_work) JOIN genre ON id = genre_id GROUP BY ALL
), dated AS (
    SELECT film_work_id, max(modified) AS modified FROM people GROUP BY ALL
)
SELECT f.id, f.rating AS imdb_rating, 18 AS age_limit, coalesce(g.genres, []) AS genres, f.title, f.description,
    coalesce(d.names, []) AS directors_names, coalesce(a.names, []) AS actors_names,
    coalesce(w.names, []) AS writers_names,
    coalesce(a.people, []) AS actors, coalesce(w.people, []) AS writers, coalesce(d.people, []) AS directors,
    {
        'outcome': if(f.title IS NOT NULL AND isfinite(f.rating)
            AND coalesce(least(g.named, a.named, w.named, d.named), true), 'loaded', 'rejected'),
        'read': coalesce(f.modified, dated.modified, g.modified) IS NOT NULL,
        'film': f.modified, 'person': dated.modified, 'genre': g.modified
    } AS state
FROM film_work f
LEFT JOIN film_genres g ON g.film_work_id = f.id
LEFT JOIN dated ON dated.film_work_id = f.id
LEFT JOIN lists a ON a.film_work_id = f.id AND a.role = 'actor'
LEFT JOIN lists w ON w.film_work_id = f.id AND w.role = 'writer'
LEFT JOIN lists d ON d.film_work_id = f.id AND d.role = 'director'
