SELECT (SELECT coalesce(max(modified), '-infinity') FROM film_work) AS film_mark,
    (SELECT coalesce(max(modified), '-infinity') FROM person) AS person_mark,
    (SELECT coalesce(max(modified), '-infinity') FROM genre) AS genre_mark
