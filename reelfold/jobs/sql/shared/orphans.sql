-- The documents of a first load that a full load after both edit feeds no longer yields.
WITH credits AS ($edited_credits),
old AS (FROM ($outcomes) WHERE read AND outcome = 'loaded'),
new AS ($with_edited_tables, person_film_work AS (FROM credits) FROM ($outcomes))
SELECT entity, id, new.id IS NULL AS source_deleted, true AS ok
FROM old LEFT JOIN new USING (entity, id) WHERE (new.read AND new.outcome = 'loaded') IS NOT TRUE
