SELECT film_work_id, role, list(person_id ORDER BY person_id) AS person_ids
FROM ($edited_credits)
WHERE film_work_id IS NOT NULL AND person_id IS NOT NULL AND role IN ('actor', 'writer', 'director')
GROUP BY film_work_id, role
