WITH crimes AS (
  SELECT CAST(date_trunc('month', date_) AS DATE) AS month_start, COUNT(*) AS num_crimes FROM crime WHERE date_ IS NOT NULL GROUP BY 1
), victims AS (
  SELECT CAST(date_trunc('month', c.date_) AS DATE) AS month_start, COUNT(*) AS num_victims
  FROM crime c JOIN victim v ON c.crime_id = v.victim_of WHERE c.date_ IS NOT NULL GROUP BY 1
)
SELECT c.month_start, CAST(c.num_crimes AS BIGINT) AS num_crimes,
       CAST(COALESCE(v.num_victims, 0) AS BIGINT) AS num_victims,
       CAST(COALESCE(v.num_victims, 0) AS DOUBLE) / c.num_crimes AS victims_per_crime
FROM crimes c LEFT JOIN victims v ON c.month_start = v.month_start
