WITH texts AS ($film_texts) SELECT token, term, count(*) AS occurrences FROM ($terms) GROUP BY token, term
