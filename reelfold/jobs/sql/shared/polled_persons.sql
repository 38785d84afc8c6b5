WITH first_run AS ($persons), second_run AS (
    SELECT rebuilt.* EXCLUDE (state) FROM ($with_edited_tables SELECT * FROM ($unchecked_persons)) rebuilt, ($marks)
    WHERE state.outcome = 'loaded' AND state.person > person_mark
)
$second_over_first
