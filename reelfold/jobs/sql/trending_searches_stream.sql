WITH counts AS (
    SELECT time_bucket(INTERVAL 6 HOUR, requested_at, TIMESTAMP '1970-01-01') - to_hours(back) AS window_start,
        array_to_string($words, ' ') AS plain_text, count(*) AS requests
    FROM (SELECT DISTINCT request_id, requested_at, query_text AS text FROM search_log), range(0, 24, 6) hours (back)
    WHERE plain_text <> '' GROUP BY ALL
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY requests DESC, plain_text))::INT AS rank,
    plain_text, requests
FROM counts QUALIFY rank <= 10
