WITH documents AS ($movies), strings AS ($movie_values)
SELECT count(*) AS total, (SELECT count(*) FROM film_work) - count(*) AS not_loaded,
    (SELECT count(DISTINCT id) FROM strings WHERE analysed AND contains(value, 'N/A')) AS with_placeholder,
    count(*) FILTER (len(writers_names) = 1) AS one_writer, count(*) FILTER (len(directors_names) = 0) AS no_director,
    (SELECT count(DISTINCT value) FROM strings WHERE field = 'genres.name') AS genre_buckets
FROM documents
