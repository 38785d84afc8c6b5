SELECT film_work_id, person_id, role
FROM (SELECT * FROM person_film_work UNION ALL BY NAME SELECT * FROM credit_edits)
QUALIFY removed IS NOT TRUE AND row_number() OVER (
    PARTITION BY film_work_id, person_id, role ORDER BY committed_at DESC NULLS LAST, edit_id DESC) = 1
