SELECT id, min(court_id) AS court_id FROM screenings GROUP BY id
