WITH pairs AS (
  SELECT c.crime_id, c.date_, c.crime_code_description, c.area_name, v.descent, v.age
  FROM crime c JOIN victim v ON c.crime_id = v.victim_of
  WHERE c.date_ BETWEEN TIMESTAMP '2010-01-01 00:00:00' AND TIMESTAMP '2022-12-01 00:00:00'
), firsts AS (
  SELECT crime_code_description, MIN(date_) AS first_seen FROM pairs GROUP BY 1
)
SELECT crime_code_description, first_seen,
       CAST(ROW_NUMBER() OVER (ORDER BY first_seen ASC, crime_code_description ASC NULLS LAST) AS INTEGER) AS position
FROM firsts
