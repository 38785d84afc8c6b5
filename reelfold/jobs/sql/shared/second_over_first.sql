-- Ends a statement that defines the documents of a first and a second run.
SELECT *, true AS rewritten FROM second_run
UNION ALL SELECT *, false FROM first_run ANTI JOIN second_run USING (id)
