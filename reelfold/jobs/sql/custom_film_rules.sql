WITH cleaned AS (
    SELECT id, trim(regexp_replace(title, '[ \t\r\n]+', ' ', 'g'), ' ') AS title,
        nullif(nullif(trim(description, E' \t\r\n'), ''), 'N/A') AS description, rating
    FROM film_work
)
SELECT *, if(rating BETWEEN 0 AND 10, [], ['rating']) || if(title NOT IN ('', 'N/A'), [], ['title']) AS errors FROM cleaned
