WITH edits AS (
    SELECT DISTINCT *, time_bucket(INTERVAL 120 SECOND, committed_at, TIMESTAMP '1970-01-01') AS poll
    FROM catalog_edits WHERE source_table IN ('film_work', 'person', 'genre')
), marked AS (
    SELECT *, greatest(
        (SELECT max(modified) FROM ($source_rows) given WHERE given.source_table = edits.source_table),
        max(if(deleted, NULL, modified)) OVER (
            PARTITION BY source_table ORDER BY poll RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING)
    ) AS mark
    FROM edits
)
SELECT edit_id, source_table, id,
    CASE WHEN deleted THEN 'deleted' WHEN modified IS NULL THEN 'undated' ELSE 'behind_mark' END AS reason,
    mark, if(deleted, NULL, epoch_us(mark) - epoch_us(modified)) AS behind_micros
FROM marked WHERE deleted OR modified IS NULL OR modified <= mark
