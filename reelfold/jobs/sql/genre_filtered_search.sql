WITH documents AS ($movies), units AS (SELECT id, 'title' AS field, '' AS element_id, title AS text FROM documents),
clauses AS ($first_clauses), hits AS (
    SELECT query_id, id, score, title, imdb_rating
    FROM ($unit_scores) JOIN search_queries USING (query_id) JOIN documents USING (id)
    WHERE genre_id IS NULL OR list_contains([listed.id FOR listed IN genres], genre_id)
)
$top_ten
