WITH c AS (
  SELECT ROW_NUMBER() OVER () AS i, crime_id, crime_code_description, CAST(date_ AS DATE) AS day
  FROM crime WHERE date_ IS NOT NULL
), r AS (
  SELECT c.i, c.crime_code_description, c.day, MIN(date_reported) AS reported
  FROM c LEFT JOIN crime_report ON reported_crime = crime_id AND date_reported >= day GROUP BY 1, 2, 3
), k AS (
  SELECT *, reported - day AS delay,
         ROW_NUMBER() OVER (PARTITION BY crime_code_description ORDER BY reported - day NULLS LAST) AS rk,
         COUNT(reported) OVER (PARTITION BY crime_code_description) AS n
  FROM r
)
SELECT crime_code_description, COUNT(*) AS crimes, COUNT(*) - COUNT(reported) AS without_report,
       CAST(MAX(delay) FILTER (rk = (n + 1) // 2) AS INTEGER) AS median_delay,
       CAST(MAX(delay) FILTER (rk = (9 * n + 9) // 10) AS INTEGER) AS p90_delay,
       CASE WHEN MAX(n) > 0 THEN
         100.0 * COUNT(*) FILTER (date_trunc('month', reported) > date_trunc('month', day)) / MAX(n) END AS late_share
FROM k GROUP BY 1
