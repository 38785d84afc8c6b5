SELECT entity, id, bool_and(is_new) AS is_new
FROM (
    SELECT entity, id, false AS is_new FROM sync_ledger WHERE ledger = 'success'
    UNION ALL SELECT entity, id, true FROM ($outcomes) WHERE read AND outcome <> 'rejected'
) GROUP BY entity, id
