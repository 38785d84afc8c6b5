WITH links AS (
    SELECT 'person_film_work' AS link_table, film_work_id AS film, person_id AS target,
        person_id IN (SELECT id FROM person) AS found,
        role IS NULL OR role NOT IN ('actor', 'writer', 'director') AS unknown_role,
        row_number() OVER (PARTITION BY film_work_id, person_id, role) > 1 AS repeated
    FROM person_film_work
    UNION ALL
    SELECT 'genre_film_work', film_work_id, genre_id, genre_id IN (SELECT id FROM genre), false,
        row_number() OVER (PARTITION BY film_work_id, genre_id) > 1
    FROM genre_film_work
), faults AS (
    SELECT link_table, film, unknown_role, repeated, film IS NULL AS null_film, target IS NULL AS null_target,
        film IS NOT NULL AND film NOT IN (SELECT id FROM film_work) AS missing_film,
        target IS NOT NULL AND NOT found AS missing_target
    FROM links
)
SELECT link_table, fault, count(*) AS links, count(DISTINCT film) AS films
FROM (UNPIVOT faults ON COLUMNS(* EXCLUDE (link_table, film)) INTO NAME fault VALUE present)
WHERE present GROUP BY link_table, fault
