SELECT victim_of, age, descent FROM victim WHERE victim_of NOT IN (SELECT crime_id FROM crime)
