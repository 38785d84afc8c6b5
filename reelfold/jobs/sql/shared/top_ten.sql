-- Ends a statement that defines hits (query_id, id, score).
SELECT *, (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id))::INT AS rank,
    count(*) OVER (PARTITION BY query_id) AS total
FROM hits QUALIFY rank <= 10
