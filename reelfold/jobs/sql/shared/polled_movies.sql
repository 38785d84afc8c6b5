WITH first_run AS ($movies), second_run AS (
    SELECT rebuilt.* EXCLUDE (state) FROM ($with_edited_tables SELECT * FROM ($unchecked_movies)) rebuilt, ($marks)
    WHERE state.outcome = 'loaded' AND (state.film > film_mark OR state.person > person_mark OR state.genre > genre_mark)
)
$second_over_first
