WITH people AS (FROM person WHERE modified IS NOT NULL), checks AS (
    SELECT person_id AS id, film_work_id AS film_id, role, unnest(['title', 'imdb_rating', 'role']) AS field,
        unnest([
            if(title IS NULL, 'missing', NULL),
            CASE WHEN rating IS NULL THEN 'missing' WHEN NOT isfinite(rating) THEN 'not_finite' END,
            if(role IN ('actor', 'writer', 'director'), NULL, 'undeclared')
        ]) AS code
    FROM person_film_work JOIN film_work ON film_work.id = film_work_id JOIN people ON people.id = person_id
)
FROM checks WHERE code IS NOT NULL
UNION SELECT id, NULL, NULL, 'full_name', 'missing' FROM people WHERE full_name IS NULL
