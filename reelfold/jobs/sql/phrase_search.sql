WITH found AS (WITH texts AS (SELECT id, description AS text FROM film_work) FROM ($terms)), wanted AS (
    WITH texts AS (SELECT query_id, query_text AS text FROM search_queries)
    SELECT query_id, term, pos - min(pos) OVER (PARTITION BY query_id) AS distance,
        count(*) OVER (PARTITION BY query_id) AS needed
    FROM ($terms)
), starts AS (
    SELECT query_id, id, pos - distance AS start FROM found JOIN wanted USING (term)
    GROUP BY query_id, id, start, needed HAVING count(*) = needed
)
SELECT query_id, id, count(*)::INT AS occurrences, min(start) AS first_pos FROM starts GROUP BY query_id, id
