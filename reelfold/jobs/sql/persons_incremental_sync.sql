$polled_persons
