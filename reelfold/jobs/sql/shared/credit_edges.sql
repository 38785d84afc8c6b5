SELECT DISTINCT c.film_work_id AS film, c.person_id AS person
FROM person_film_work c JOIN film_work f ON f.id = c.film_work_id JOIN person p ON p.id = c.person_id
WHERE p.full_name IS DISTINCT FROM 'N/A'
