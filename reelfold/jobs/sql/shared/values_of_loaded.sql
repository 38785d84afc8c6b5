-- Every string in the movies of the table loaded, and whether its field is analysed.
WITH objects AS (
    SELECT id, 'genres' AS list_name, 'name' AS label, item.id AS element_id, item.name AS value
    FROM (SELECT id, unnest(genres) AS item FROM loaded)
    UNION ALL
    SELECT id, list_name, 'full_name', item.id, item.full_name
    FROM (SELECT id, list_name, unnest(people) AS item FROM (UNPIVOT (SELECT id, actors, writers, directors FROM loaded)
        ON actors, writers, directors INTO NAME list_name VALUE people))
)
SELECT id, 'id' AS field, '' AS element_id, id AS value, false AS analysed FROM loaded
UNION ALL SELECT id, 'title.raw', '', title, false FROM loaded
UNION ALL SELECT id, 'title', '', title, true FROM loaded
UNION ALL SELECT id, 'description', '', description, true FROM loaded
UNION ALL SELECT id, 'actors_names', '', unnest(actors_names), true FROM loaded
UNION ALL SELECT id, 'writers_names', '', unnest(writers_names), true FROM loaded
UNION ALL SELECT id, 'directors_names', '', unnest(directors_names), true FROM loaded
UNION ALL SELECT id, list_name || '.id', element_id, element_id, false FROM objects
UNION ALL SELECT id, list_name || '.' || label, element_id, value, true FROM objects
