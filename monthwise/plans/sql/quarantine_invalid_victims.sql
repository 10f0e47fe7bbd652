SELECT victim_of, age, descent,
       CASE WHEN victim_of NOT IN (SELECT crime_id FROM crime) THEN 'orphan'
            WHEN age IS NULL THEN 'missing_age' ELSE 'negative_age' END AS reason
FROM victim
WHERE victim_of NOT IN (SELECT crime_id FROM crime) OR age IS NULL OR age < 0
