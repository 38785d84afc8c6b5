SELECT f.id, coalesce(f.modified > '2024-02-01', false) AS self_changed,
    count(DISTINCT p.id) AS changed_people, count(DISTINCT g.id) AS changed_genres
FROM film_work f
LEFT JOIN person_film_work c ON c.film_work_id = f.id
LEFT JOIN (FROM person WHERE modified > '2024-02-01') p ON p.id = c.person_id
LEFT JOIN genre_film_work l ON l.film_work_id = f.id
LEFT JOIN (FROM genre WHERE modified > '2024-02-01') g ON g.id = l.genre_id
GROUP BY f.id, f.modified HAVING self_changed OR changed_people + changed_genres > 0
