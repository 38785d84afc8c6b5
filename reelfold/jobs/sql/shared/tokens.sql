-- One row per token in the column text of the table texts.
SELECT *, token IN (SELECT word FROM stop_words) AS is_stop
FROM (
    SELECT * EXCLUDE (text, words), generate_subscripts(words, 1)::INT - 1 AS pos, unnest(words) AS token
    FROM (SELECT *, $words AS words FROM texts)
)
