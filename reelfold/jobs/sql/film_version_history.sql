WITH states AS (
    SELECT id, {'title': title, 'rating': rating} AS state, NULL::TIMESTAMP AS since, NULL::BIGINT AS edit_id FROM film_work
    UNION
    SELECT id, if(deleted, NULL, {'title': name, 'rating': rating}), committed_at, edit_id
    FROM catalog_edits WHERE source_table = 'film_work'
), starts AS (
    FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY since NULLS FIRST, edit_id)
), runs AS (
    SELECT *, lead(since) OVER (PARTITION BY id ORDER BY since NULLS FIRST, edit_id) AS valid_to FROM starts
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY since NULLS FIRST, edit_id))::INT AS version,
    state.title, state.rating, since AS valid_from, valid_to
FROM runs WHERE state IS NOT NULL
