WITH failing (entity, id, path) AS (
    SELECT 'movies', id, path FROM ($movie_errors)
    UNION SELECT 'persons', id, 'full_name' FROM person WHERE modified IS NOT NULL AND full_name IS NULL
    UNION SELECT 'persons', p.id, 'films'
        FROM person p JOIN person_film_work c ON c.person_id = p.id JOIN film_work f ON f.id = c.film_work_id
        WHERE p.modified IS NOT NULL AND (f.title IS NULL OR isfinite(f.rating) IS NOT TRUE)
    UNION SELECT 'genres', id, 'name' FROM genre WHERE modified IS NOT NULL AND name IS NULL
)
FROM (
    SELECT entity, id, error, false AS is_new FROM sync_ledger WHERE ledger = 'reject'
    UNION ALL SELECT entity, id, string_agg(path, ',' ORDER BY path), true FROM failing GROUP BY entity, id
) QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY is_new, error NULLS LAST) = 1
