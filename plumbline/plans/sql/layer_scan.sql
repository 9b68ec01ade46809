SELECT * FROM screenings
