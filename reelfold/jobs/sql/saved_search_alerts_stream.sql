WITH edits AS (
    WITH texts AS (
        SELECT edit_id, id, committed_at, unnest([name, description]) AS text
        FROM catalog_edits WHERE source_table = 'film_work' AND NOT deleted
    )
    SELECT edit_id, id, committed_at, list(term) AS held FROM ($terms) GROUP BY ALL
), searches AS (
    WITH texts AS (SELECT query_id, query_text AS text FROM search_queries)
    SELECT query_id, list(term) AS wanted FROM ($terms) GROUP BY ALL
)
SELECT query_id, id, min(committed_at) AS first_at, count(*) AS matching_edits
FROM searches JOIN edits ON list_has_all(held, wanted) GROUP BY query_id, id
