WITH all_edits AS (FROM catalog_edits), states AS MATERIALIZED (
    SELECT 1 AS cycle, * FROM ($outcomes)
    UNION ALL SELECT 2, * FROM (
        WITH catalog_edits AS (FROM all_edits WHERE committed_at < '2024-03-03') FROM ($with_edited_tables FROM ($outcomes)))
    UNION ALL SELECT 3, * FROM (
        WITH catalog_edits AS (FROM all_edits WHERE committed_at < '2024-03-06') FROM ($with_edited_tables FROM ($outcomes)))
    UNION ALL SELECT 4, * FROM ($with_edited_tables FROM ($outcomes))
), marks AS (
    SELECT after.cycle, max(film) AS film_mark, max(person) AS person_mark, max(genre) AS genre_mark
    FROM range(0, 5) after (cycle) LEFT JOIN states ON states.cycle <= after.cycle GROUP BY after.cycle
), readings AS (
    SELECT states.* FROM states JOIN marks ON marks.cycle = states.cycle - 1
    WHERE film > coalesce(film_mark, '-infinity') OR person > coalesce(person_mark, '-infinity')
        OR genre > coalesce(genre_mark, '-infinity')
)
SELECT m.cycle::INT AS cycle, e.entity,
    count(*) FILTER (r.cycle = m.cycle) AS extracted,
    count(*) FILTER (r.cycle = m.cycle AND outcome = 'rejected') AS rejected,
    count(*) FILTER (r.cycle = m.cycle AND outcome = 'refused') AS refused,
    count(*) FILTER (r.cycle = m.cycle AND outcome = 'loaded') AS loaded,
    count(DISTINCT id) FILTER (outcome = 'loaded') AS stored,
    count(DISTINCT id) FILTER (outcome <> 'rejected') AS validated_ever,
    any_value(CASE e.entity WHEN 'movies' THEN film_mark WHEN 'persons' THEN person_mark ELSE genre_mark END) AS mark
FROM marks m CROSS JOIN (VALUES ('movies'), ('persons'), ('genres')) e (entity)
LEFT JOIN readings r ON r.entity = e.entity AND r.cycle <= m.cycle
WHERE m.cycle > 0 GROUP BY m.cycle, e.entity
