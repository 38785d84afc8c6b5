WITH bad_films AS (SELECT id FROM film_work WHERE title IS NULL OR isfinite(rating) IS NOT TRUE),
blocks (kind, id, root, document) AS (
    SELECT 'film', id, 'film', id FROM bad_films
    UNION SELECT 'film', b.id, 'person', p.id
        FROM bad_films b JOIN person_film_work c ON c.film_work_id = b.id JOIN person p ON p.id = c.person_id
    UNION SELECT 'genre', id, 'genre', id FROM genre WHERE name IS NULL
    UNION SELECT 'genre', g.id, 'film', f.id
        FROM genre g JOIN genre_film_work l ON l.genre_id = g.id JOIN film_work f ON f.id = l.film_work_id WHERE g.name IS NULL
    UNION SELECT 'person', id, 'person', id FROM person WHERE full_name IS NULL
    UNION SELECT if(p.id IS NULL, 'missing_person', 'person'), coalesce(c.person_id, ''), 'film', f.id
        FROM film_work f JOIN person_film_work c ON c.film_work_id = f.id LEFT JOIN person p ON p.id = c.person_id
        WHERE c.role IN ('actor', 'writer', 'director') AND p.full_name IS NULL
)
SELECT kind, id, count(*) AS blocked, count(*) FILTER (causes = 1) AS blocked_alone
FROM (SELECT *, count(*) OVER (PARTITION BY root, document) AS causes FROM blocks) GROUP BY kind, id
