WITH units AS (FROM ($film_texts) WHERE field = 'description'), clauses AS ($first_clauses),
hits AS (SELECT query_id, id, score FROM ($unit_scores))
$top_ten
