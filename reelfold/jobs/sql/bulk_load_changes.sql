SELECT 'movies' AS entity, id, true AS ok, NULL::VARCHAR AS error FROM ($polled_movies) WHERE rewritten
