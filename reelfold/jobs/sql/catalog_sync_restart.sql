WITH readings AS (
    SELECT 1 AS cycle, entity, id, label, outcome FROM ($outcomes) WHERE read
    UNION ALL
    SELECT 2, entity, id, label, outcome FROM ($with_edited_tables SELECT * FROM ($outcomes)), ($marks)
    WHERE film > film_mark OR person > person_mark OR genre > genre_mark
)
SELECT entity, id, arg_max(label, cycle) FILTER (outcome = 'loaded') AS label,
    bool_or(cycle = 2 AND outcome = 'loaded') AS rewritten, bool_or(outcome = 'rejected') AS ever_rejected
FROM readings GROUP BY entity, id HAVING bool_or(outcome = 'loaded')
