WITH judged AS (
    SELECT c.person_id, f.id AS film, f.title IS NULL AS untitled, isfinite(f.rating) IS NOT TRUE AS unrated,
        c.role IS NULL OR c.role NOT IN ('actor', 'writer', 'director') AS odd_role
    FROM person_film_work c JOIN film_work f ON f.id = c.film_work_id
)
SELECT id, state.outcome, full_name IS NULL AS name_missing,
    count(DISTINCT film) FILTER (untitled) AS untitled_films, count(DISTINCT film) FILTER (unrated) AS unrated_films,
    count(DISTINCT film) FILTER (odd_role) AS odd_role_films, min(film) FILTER (untitled OR unrated OR odd_role) AS first_film
FROM ($unchecked_persons) LEFT JOIN judged ON person_id = id
WHERE state.read AND state.outcome <> 'loaded' GROUP BY ALL
