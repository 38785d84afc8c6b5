SELECT source_table, id, name, modified, row_number() OVER (PARTITION BY source_table ORDER BY modified, id) AS position
FROM ($source_rows) WHERE modified > '2024-02-01'
