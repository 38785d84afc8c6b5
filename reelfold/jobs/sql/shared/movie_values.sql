WITH loaded AS ($movies) FROM ($values_of_loaded)
