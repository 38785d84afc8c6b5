SELECT entity, id, field, count(*)::INT AS matches
FROM ($document_values) WHERE (analysed OR field = 'name') AND contains(value, 'N/A') GROUP BY ALL
