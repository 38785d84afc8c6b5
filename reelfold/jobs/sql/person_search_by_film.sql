WITH loaded_persons AS ($persons),
units AS (SELECT id, role AS field, film.id AS element_id, film.title AS text FROM ($embedded_films)),
clauses AS ($first_clauses), hits AS (
    SELECT {'query_id': query_id, 'role': field} AS query_id, id, avg(score) AS score, count(*)::INT AS matched_films
    FROM ($unit_scores) GROUP BY ALL
)
SELECT unnest(query_id), * EXCLUDE (query_id) FROM ($top_ten)
