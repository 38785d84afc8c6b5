SELECT field, (row_number() OVER (PARTITION BY field ORDER BY count(DISTINCT id) DESC, value))::INT AS rank, value,
    count(DISTINCT id) AS doc_count, count(*) OVER (PARTITION BY field) AS distinct_values
FROM ($movie_values) WHERE field IN ('genres.name', 'actors.id', 'writers.id', 'directors.id', 'title.raw')
GROUP BY field, value QUALIFY rank <= 100
