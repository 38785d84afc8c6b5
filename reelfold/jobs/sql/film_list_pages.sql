WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY list_name ORDER BY imdb_rating DESC, id) - 1 AS place
    FROM (SELECT unnest(['all'] || [listed.id FOR listed IN genres]) AS list_name, id, title, imdb_rating FROM ($movies))
)
SELECT list_name, id, place // 50 + 1 AS page, (place % 50 + 1)::INT AS slot,
    max(place) OVER (PARTITION BY list_name) // 50 + 1 AS total_pages, title, imdb_rating
FROM placed
