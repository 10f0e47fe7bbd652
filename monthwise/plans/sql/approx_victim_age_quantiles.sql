WITH pairs AS (
  SELECT c.crime_code_description, v.age,
         ROW_NUMBER() OVER (PARTITION BY c.crime_code_description ORDER BY v.age) AS rk,
         COUNT(*) OVER (PARTITION BY c.crime_code_description) AS n
  FROM crime c JOIN victim v ON c.crime_id = v.victim_of
  WHERE v.age IS NOT NULL AND v.age >= 0 AND c.crime_code_description IS NOT NULL
)
SELECT crime_code_description, CAST(MAX(n) AS BIGINT) AS victims,
       CAST(MIN(age) FILTER (WHERE rk = CAST(ceil(n * 0.5) AS BIGINT)) AS INTEGER) AS median_age,
       CAST(MIN(age) FILTER (WHERE rk = CAST(ceil(n * 0.9) AS BIGINT)) AS INTEGER) AS p90_age
FROM pairs GROUP BY 1
