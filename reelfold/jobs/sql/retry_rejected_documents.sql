SELECT entity, id, coalesce(outcome, 'gone') AS outcome, label
FROM (SELECT DISTINCT entity, id FROM sync_ledger WHERE ledger = 'reject' AND entity IN ('movies', 'persons', 'genres'))
LEFT JOIN ($with_edited_tables FROM ($outcomes)) USING (entity, id)
