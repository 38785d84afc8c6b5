SELECT * EXCLUDE (state) FROM ($unchecked_genres) WHERE state.read AND state.outcome = 'loaded'
