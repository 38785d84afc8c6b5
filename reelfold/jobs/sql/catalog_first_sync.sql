SELECT entity, id, outcome FROM ($outcomes) WHERE read
