SELECT source_table, id, name, if(source_table = 'person', NULL, description) AS description,
    if(source_table = 'film_work', rating, NULL) AS rating, modified, edit_id
FROM (SELECT * FROM ($source_rows) UNION ALL BY NAME SELECT * FROM catalog_edits)
WHERE source_table IN ('film_work', 'person', 'genre')
QUALIFY deleted IS NOT TRUE
    AND row_number() OVER (PARTITION BY source_table, id ORDER BY committed_at DESC NULLS LAST, edit_id DESC) = 1
