WITH units AS (FROM ($movie_units) WHERE field = 'actors.full_name'), clauses AS (
    SELECT query_id, unnest([0, 1]) AS clause, 'actors.full_name' AS field, unnest([query_text, second_text]) AS text
    FROM search_queries
), actors AS (
    SELECT query_id, id, sum(score) AS score FROM ($unit_scores) JOIN search_queries USING (query_id)
    GROUP BY query_id, id, element_id, second_text HAVING count(*) = if(second_text IS NULL, 1, 2)
), hits AS (
    SELECT query_id, id, avg(score) AS score, count(*)::INT AS matched_actors FROM actors GROUP BY query_id, id
)
$top_ten
