SELECT * EXCLUDE (state) FROM ($unchecked_persons) WHERE state.read AND state.outcome = 'loaded'
