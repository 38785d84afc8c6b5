$genres
