$movie_errors
