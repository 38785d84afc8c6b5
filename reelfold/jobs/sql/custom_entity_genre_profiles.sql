SELECT g.id, g.name, count(f.id) AS film_count, avg(f.rating) FILTER (isfinite(f.rating)) AS mean_rating,
    coalesce((list({'id': f.id, 'title': f.title, 'imdb_rating': f.rating} ORDER BY f.rating DESC, f.id)
        FILTER (f.title IS NOT NULL AND isfinite(f.rating)))[:10], []) AS top_films
FROM ($genres) g
LEFT JOIN (SELECT DISTINCT * FROM genre_film_work) l ON l.genre_id = g.id
LEFT JOIN film_work f ON f.id = l.film_work_id
GROUP BY g.id, g.name
