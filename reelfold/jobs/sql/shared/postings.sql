-- The postings of the table texts (id, field, element_id, text).
SELECT field, term, id, element_id, count(*)::INT AS tf, (sum(count(*)) OVER (PARTITION BY field, id, element_id))::INT AS dl
FROM ($terms) GROUP BY field, term, id, element_id
