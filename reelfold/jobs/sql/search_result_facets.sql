WITH units AS (FROM ($movie_units) WHERE field IN ('title', 'description')), clauses AS ($first_clauses)
SELECT query_id, genre_name, count(*) AS doc_count, avg(imdb_rating) AS mean_rating
FROM (SELECT DISTINCT query_id, id FROM ($unit_scores))
JOIN (SELECT DISTINCT id, imdb_rating, unnest(genres).name AS genre_name FROM ($movies)) USING (id)
GROUP BY query_id, genre_name
