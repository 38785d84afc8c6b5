WITH searches AS (
    SELECT array_to_string($words, ' ') AS plain_text, count(*) AS requests, max(requested_at) AS last_requested
    FROM (SELECT DISTINCT request_id, requested_at, query_text AS text FROM search_log) GROUP BY ALL
), typed AS (WITH texts AS (SELECT *, plain_text AS text FROM searches) FROM ($terms)), titled AS (
    WITH texts AS (SELECT id IN (SELECT id FROM ($movies)) AS loaded, title AS text FROM film_work)
    SELECT DISTINCT term, loaded FROM ($terms)
)
SELECT plain_text, requests, last_requested, count(loaded) > 0 AS in_unloaded
FROM typed LEFT JOIN titled USING (term) GROUP BY ALL HAVING bool_or(loaded) IS NOT TRUE
