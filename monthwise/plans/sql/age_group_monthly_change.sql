WITH victims AS (
  SELECT CAST(date_trunc('month', c.date_) AS DATE) AS month_start,
         CASE WHEN v.age BETWEEN 0 AND 17 THEN '0-17' WHEN v.age BETWEEN 18 AND 49 THEN '18-49'
              WHEN v.age BETWEEN 50 AND 64 THEN '50-64' ELSE '65+' END AS age_group,
         CASE WHEN contains(c.crime_code_description, 'THEFT') THEN 'Theft Victims' ELSE 'Assault Victims' END AS category
  FROM crime c JOIN victim v ON c.crime_id = v.victim_of
  WHERE c.date_ BETWEEN TIMESTAMP '2010-01-01 00:00:00' AND TIMESTAMP '2023-01-31 00:00:00'
    AND v.age IS NOT NULL AND v.age >= 0
    AND (contains(c.crime_code_description, 'THEFT') OR contains(c.crime_code_description, 'ASSAULT'))
), patients AS (
  SELECT CAST(date_trunc('month', c.case_date) AS DATE) AS month_start, p.age_group, 'COVID-19 Patients' AS category
  FROM covid_19 c JOIN patient p ON c.case_id = p.infected_case
  WHERE c.current_status = 'Laboratory-confirmed case'
    AND c.case_date BETWEEN DATE '2010-01-01' AND DATE '2023-01-31'
    AND p.age_group IN ('0 - 17 years', '18 to 49 years', '50 to 64 years', '65+ years')
), levels AS (
  SELECT month_start, age_group, category, COUNT(*) AS value
  FROM (SELECT * FROM victims UNION ALL SELECT * FROM patients)
  GROUP BY 1, 2, 3
)
SELECT month_start,
       CAST(value - LAG(value) OVER (PARTITION BY age_group, category ORDER BY month_start) AS BIGINT) AS monthly_change,
       age_group, category
FROM levels
