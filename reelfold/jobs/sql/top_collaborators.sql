WITH edges AS ($credit_edges)
SELECT a.person AS id, (row_number() OVER (PARTITION BY a.person ORDER BY count(*) DESC, b.person))::INT AS rank,
    b.person AS other_id, count(*) AS shared_films, count(*) OVER (PARTITION BY a.person) AS collaborators
FROM edges a JOIN edges b ON a.film = b.film AND a.person <> b.person
GROUP BY a.person, b.person QUALIFY rank <= 5
