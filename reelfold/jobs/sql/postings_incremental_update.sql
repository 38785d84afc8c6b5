WITH old AS (WITH texts AS ($film_texts) $postings), new AS ($with_edited_tables, texts AS ($film_texts) $postings)
SELECT field, term, id, CASE WHEN old.tf IS NULL THEN 'added' WHEN new.tf IS NULL THEN 'removed' ELSE 'updated' END AS change,
    new.tf, new.dl
FROM old FULL JOIN new USING (field, term, id)
WHERE old.tf IS DISTINCT FROM new.tf OR old.dl IS DISTINCT FROM new.dl
