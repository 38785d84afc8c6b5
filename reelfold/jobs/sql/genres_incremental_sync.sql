WITH first_run AS ($genres), second_run AS (
    SELECT rebuilt.* EXCLUDE (state) FROM ($with_edited_tables SELECT * FROM ($unchecked_genres)) rebuilt, ($marks)
    WHERE state.outcome = 'loaded' AND state.genre > genre_mark
)
$second_over_first
