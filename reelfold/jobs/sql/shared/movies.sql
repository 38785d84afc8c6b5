SELECT * EXCLUDE (state) FROM ($unchecked_movies) WHERE state.read AND state.outcome = 'loaded'
