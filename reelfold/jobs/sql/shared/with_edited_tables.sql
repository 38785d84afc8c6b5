-- Begins a statement in which the three entity tables are the edited ones.
WITH edited AS ($edited_rows),
film_work AS (SELECT id, name AS title, description, rating, modified FROM edited WHERE source_table = 'film_work'),
person AS (SELECT id, name AS full_name, modified FROM edited WHERE source_table = 'person'),
genre AS (SELECT id, name, description, modified FROM edited WHERE source_table = 'genre')
