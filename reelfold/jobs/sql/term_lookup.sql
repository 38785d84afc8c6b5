SELECT query_id, if(m.id = query_text, 'id', 'title.raw') AS field, m.*
FROM search_queries JOIN ($movies) m ON query_text IN (m.id, m.title)
