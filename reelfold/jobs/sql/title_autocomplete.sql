WITH titles AS (
    SELECT id, text, rating, array_to_string($words, ' ') AS plain
    FROM (SELECT *, title AS text FROM film_work WHERE isfinite(rating))
)
SELECT left(plain, typed) AS prefix, (row_number() OVER (PARTITION BY prefix ORDER BY rating DESC, id))::INT AS rank,
    id, text AS title, count(*) OVER (PARTITION BY prefix) AS total
FROM titles JOIN range(2, 13) lengths (typed) ON typed <= length(plain) QUALIFY rank <= 5
