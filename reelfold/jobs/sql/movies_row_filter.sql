WITH changed AS (SELECT source_table, id FROM ($source_rows) WHERE modified > '2024-02-01'), kept AS MATERIALIZED (
    SELECT f.id, c.film_work_id AS credited, c.person_id, c.role, l.film_work_id AS linked, l.genre_id
    FROM film_work f
    LEFT JOIN person_film_work c ON c.film_work_id = f.id
    LEFT JOIN genre_film_work l ON l.film_work_id = f.id
    WHERE f.id IN (SELECT id FROM changed WHERE source_table = 'film_work')
        OR c.person_id IN (SELECT id FROM changed WHERE source_table = 'person')
        OR l.genre_id IN (SELECT id FROM changed WHERE source_table = 'genre')
), lost AS (
    SELECT film_work_id FROM (FROM person_film_work EXCEPT SELECT credited, person_id, role FROM kept)
    UNION SELECT film_work_id FROM (FROM genre_film_work EXCEPT SELECT linked, genre_id FROM kept)
), built AS (
    WITH person_film_work AS (SELECT credited AS film_work_id, person_id, role FROM kept),
        genre_film_work AS (SELECT linked AS film_work_id, genre_id FROM kept)
    FROM ($unchecked_movies)
)
SELECT * EXCLUDE (state), EXISTS (FROM lost WHERE film_work_id = id) AS truncated
FROM built WHERE state.outcome = 'loaded' AND id IN (SELECT id FROM kept)
