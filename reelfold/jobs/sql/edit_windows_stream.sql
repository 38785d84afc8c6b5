SELECT time_bucket(INTERVAL 120 SECOND, committed_at, TIMESTAMP '1970-01-01') AS window_start, source_table,
    count(*) AS edits, count(*) FILTER (deleted) AS deletes, count(DISTINCT id) AS rows_touched,
    max(modified) AS max_modified
FROM (SELECT DISTINCT * FROM catalog_edits) GROUP BY ALL
