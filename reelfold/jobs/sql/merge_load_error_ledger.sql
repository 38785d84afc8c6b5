SELECT entity, id, error, bool_and(is_new) AS is_new
FROM (
    SELECT entity, id, coalesce(error, '') AS error, false AS is_new FROM sync_ledger WHERE ledger = 'load_error'
    UNION ALL
    SELECT 'persons', id, 'strict_mapping', true FROM ($unchecked_persons) WHERE state.read AND state.outcome = 'refused'
) GROUP BY entity, id, error
