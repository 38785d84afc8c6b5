SELECT DISTINCT entity, field, value, id FROM ($document_values) WHERE NOT analysed
