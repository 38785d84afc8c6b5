WITH edits AS (
    SELECT *, committed_at > lag(committed_at) OVER in_order + INTERVAL 120 SECOND AS breaks
    FROM (SELECT DISTINCT * FROM catalog_edits)
    WINDOW in_order AS (PARTITION BY source_table, id ORDER BY committed_at, edit_id)
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY source_table, id ORDER BY committed_at, edit_id) AS burst FROM edits
)
SELECT source_table, id, min(committed_at) AS first_at, max(committed_at) AS last_at, count(*) AS edits,
    last(edit_id ORDER BY committed_at, edit_id) AS last_edit_id, last(deleted ORDER BY committed_at, edit_id) AS ends_deleted
FROM numbered GROUP BY source_table, id, burst
