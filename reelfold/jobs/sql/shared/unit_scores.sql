-- BM25 of the table clauses (query_id, clause, field, text) against the table units (id, field, element_id, text).
WITH postings AS MATERIALIZED (WITH texts AS (FROM units) $postings),
wanted AS (WITH texts AS (FROM clauses) FROM ($terms)),
fields AS (
    SELECT field, count(*) AS units, avg(dl) AS mean_dl FROM (SELECT DISTINCT field, id, element_id, dl FROM postings)
    GROUP BY field
), rarity AS (SELECT field, term, count(*) AS n FROM postings GROUP BY ALL)
SELECT query_id, clause, field, id, element_id,
    sum(ln(1 + (units - n + 0.5) / (n + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / mean_dl))) AS score
FROM wanted JOIN postings USING (field, term) JOIN rarity USING (field, term) JOIN fields USING (field)
GROUP BY ALL
