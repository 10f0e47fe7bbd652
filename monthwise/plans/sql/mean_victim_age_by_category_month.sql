SELECT CAST(date_trunc('month', c.date_) AS DATE) AS month_start,
       CASE WHEN contains(c.crime_code_description, 'THEFT') THEN 'Theft Victims' ELSE 'Assault Victims' END AS category,
       CAST(COUNT(*) AS BIGINT) AS victims, CAST(AVG(v.age) AS DOUBLE) AS mean_age
FROM crime c JOIN victim v ON c.crime_id = v.victim_of
WHERE c.date_ BETWEEN TIMESTAMP '2010-01-01 00:00:00' AND TIMESTAMP '2023-01-31 00:00:00'
  AND v.age IS NOT NULL AND v.age >= 0
  AND (contains(c.crime_code_description, 'THEFT') OR contains(c.crime_code_description, 'ASSAULT'))
GROUP BY 1, 2
