WITH texts AS (SELECT doc_id, text FROM documents),
counts AS MATERIALIZED (SELECT term, doc_id, count(*) AS tf FROM ($terms) GROUP BY ALL)
SELECT term, count(*) AS doc_freq, sum(tf)::BIGINT AS total_freq, max(tf) AS max_tf,
    ln(1 + ((SELECT count(DISTINCT doc_id) FROM counts) - count(*) + 0.5) / (count(*) + 0.5)) AS idf
FROM counts GROUP BY term
