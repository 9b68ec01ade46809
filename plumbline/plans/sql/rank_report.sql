SELECT race, count(*) AS n, row_number() OVER (ORDER BY n DESC, race)::INT AS rank_no
FROM screenings
GROUP BY race
