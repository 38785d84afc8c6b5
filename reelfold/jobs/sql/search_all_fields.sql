WITH strings AS MATERIALIZED (FROM ($movie_values) WHERE element_id = ''),
units AS (SELECT id, field, element_id, value AS text FROM strings WHERE analysed), clauses AS ($first_clauses),
exact AS (
    SELECT id, value, count(*) OVER (PARTITION BY field) AS units, count(*) OVER (PARTITION BY field, value) AS n
    FROM strings WHERE NOT analysed
), hits AS (
    SELECT query_id, id, max(score) AS score
    FROM (
        SELECT query_id, id, score FROM ($unit_scores)
        UNION ALL SELECT query_id, id, ln(1 + (units - n + 0.5) / (n + 0.5)) FROM exact JOIN search_queries ON value = query_text
    ) GROUP BY query_id, id
)
$top_ten
