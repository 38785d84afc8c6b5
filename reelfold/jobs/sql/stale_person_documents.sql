WITH loaded_persons AS ($polled_persons)
SELECT DISTINCT e.id, film.id AS film_id, film.title AS stored_title, f.name AS current_title,
    film.imdb_rating AS stored_rating, f.rating AS current_rating, f.id IS NULL AS film_deleted
FROM ($embedded_films) e LEFT JOIN ($edited_rows) f ON f.source_table = 'film_work' AND f.id = film.id
WHERE film.title IS DISTINCT FROM f.name OR film.imdb_rating IS DISTINCT FROM f.rating
