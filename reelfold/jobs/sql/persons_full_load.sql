$persons
