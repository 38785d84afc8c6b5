-- Each saved search's text against every field of the table units.
SELECT query_id, 0 AS clause, field, query_text AS text FROM search_queries, (SELECT DISTINCT field FROM units)
