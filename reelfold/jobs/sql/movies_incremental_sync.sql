$polled_movies
