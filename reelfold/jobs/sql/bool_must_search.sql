WITH units AS (FROM ($movie_units) WHERE field IN ('title', 'actors_names')), clauses AS (
    SELECT query_id, 0 AS clause, 'title' AS field, query_text AS text FROM search_queries
    UNION ALL SELECT query_id, 1, 'actors_names', second_text FROM search_queries
), hits AS (
    SELECT query_id, id, sum(score) AS score FROM ($unit_scores) JOIN search_queries USING (query_id)
    GROUP BY query_id, id, second_text HAVING count(*) = if(second_text IS NULL, 1, 2)
)
$top_ten
