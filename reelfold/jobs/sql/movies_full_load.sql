$movies
