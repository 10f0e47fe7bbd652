WITH pairs AS (
  SELECT c.date_,
         CASE WHEN contains(c.crime_code_description, 'THEFT') THEN 'Theft Victims' ELSE 'Assault Victims' END AS category,
         CASE WHEN v.age BETWEEN 0 AND 17 THEN '0-17' WHEN v.age BETWEEN 18 AND 49 THEN '18-49'
              WHEN v.age BETWEEN 50 AND 64 THEN '50-64' ELSE '65+' END AS age_group
  FROM crime c JOIN victim v ON c.crime_id = v.victim_of
  WHERE c.date_ >= TIMESTAMP '2018-03-01 00:00:00' AND c.date_ < TIMESTAMP '2022-03-01 00:00:00'
    AND v.age IS NOT NULL AND v.age >= 0
    AND (contains(c.crime_code_description, 'THEFT') OR contains(c.crime_code_description, 'ASSAULT'))
), c AS (
  SELECT category, age_group,
         COUNT(*) FILTER (WHERE date_ < TIMESTAMP '2020-03-01 00:00:00') AS before,
         COUNT(*) FILTER (WHERE NOT (date_ < TIMESTAMP '2020-03-01 00:00:00')) AS after
  FROM pairs GROUP BY 1, 2
)
SELECT category, age_group, before / 24.0::DOUBLE AS before_monthly_avg, after / 24.0::DOUBLE AS after_monthly_avg,
       CASE WHEN before = 0 THEN NULL
            ELSE 100.0::DOUBLE * (after / 24.0::DOUBLE - before / 24.0::DOUBLE) / (before / 24.0::DOUBLE) END AS percent_change
FROM c
