WITH requests AS (SELECT DISTINCT * FROM search_log), units AS (FROM ($film_texts) WHERE field = 'title'),
clauses AS (SELECT request_id AS query_id, 0 AS clause, 'title' AS field, query_text AS text FROM requests),
shown AS (
    SELECT request_id AS query_id, requested_at, opened_id, id, min(pos) AS pos
    FROM (SELECT *, unnest(shown_ids) AS id, generate_subscripts(shown_ids, 1) AS pos FROM requests)
    WHERE id IS NOT NULL GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY pos) AS as_shown,
        row_number() OVER (PARTITION BY query_id ORDER BY round(coalesce(score, 0), 6) DESC, id) AS by_title
    FROM shown LEFT JOIN ($unit_scores) USING (query_id, id)
)
SELECT requested_at::DATE AS day, count(*) AS judged, avg(1 / as_shown) AS mrr_shown, avg(1 / by_title) AS mrr_title
FROM placed WHERE id = opened_id GROUP BY day
